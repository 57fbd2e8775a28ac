"""Full standard licence notices, encrypted keys and heavily repeated lines; names, keys and texts are made up."""

import base64
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import licenses, weighted_fingerprints
from marketlake.llm.credentials import find_secrets

ASF = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at

   http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

GNU = """This {thing} is free software; you can redistribute it and/or
modify it under the terms of the GNU {kind}General Public License
as published by the Free Software Foundation; either
version {version} of the License, or (at your option) any later version.

This {thing} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
{kind}General Public License for more details.

You should have received a copy of the GNU {kind}General Public License
along with this {thing}.  If not, see <https://www.gnu.org/licenses/>."""

BSD = """Copyright (c) 2020, Jane Example
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

ISC = """Copyright (c) 2020 Jane Example

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

NOTICES = [
    (ASF, ["Apache-2.0"]), (BSD, ["BSD-2-Clause"]), (ISC, ["ISC"]),
    (BSD + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
     "products derived from\n   this software without specific prior written permission.", ["BSD-3-Clause"]),
    (GNU.format(thing="program", kind="", version=2), ["GPL-2.0"]), (GNU.format(thing="program", kind="", version=3), ["GPL-3.0"]),
    (GNU.format(thing="library", kind="Lesser ", version="2.1"), ["LGPL-2.1"]),
    (GNU.format(thing="program", kind="Affero ", version=3), ["AGPL-3.0"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("x = 1  # SPDX-License-Identifier: GPL-2.0-or-later\n", ["GPL-2.0-or-later"]),
    ("SPDX-License-Identifier: LGPL-3.0-only", ["LGPL-3.0-only"]),
    ("Licensed under the GNU General Public License v3.", ["GPL-3.0"]),
    ("Copyright 2020 Jane Example. All rights reserved.", ["Proprietary"]), ("Free software is a matter of liberty.", [])]


def test_each_standard_notice_gives_its_licence(spark):
    rows = [(3 * n + k, wrap(text)) for n, (text, _) in enumerate(NOTICES) for k, wrap in enumerate((
        str, lambda t: "\n".join(f" * {line}" for line in t.split("\n")), lambda t: "\n".join(f"// {line}" for line in t.split("\n"))))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()}
    assert found == {3 * n + k: names for n, (_, names) in enumerate(NOTICES) for k in range(3)}


def _der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def _pem(label, data, headers=""):
    lines = base64.b64encode(data).decode()
    return "\n".join([f"-----BEGIN {label}-----", *([headers, ""] if headers else []),
                      *(lines[k:k + 64] for k in range(0, len(lines), 64)), f"-----END {label}-----"])


def test_encrypted_keys_are_confirmed_by_their_structure():
    body = random.Random(1).randbytes(320)
    scheme = _der(0x30, _der(0x06, bytes.fromhex("2a864886f70d01050d")), _der(0x30))
    other = _der(0x30, _der(0x06, bytes.fromhex("2a0304")), _der(0x30))
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF"
    keys = [_pem("ENCRYPTED PRIVATE KEY", _der(0x30, scheme, _der(0x04, body))), _pem("RSA PRIVATE KEY", body, headers)]
    for key in keys:
        for text in (key, key.replace("\n", "\\n")):
            assert find_secrets(f"a {text} b")[-1] == ("private_key", 2, 2 + len(text))
    for text in (_pem("ENCRYPTED PRIVATE KEY", _der(0x30, other, _der(0x04, body))), _pem("RSA PRIVATE KEY", body),
                 _pem("RSA PRIVATE KEY", body[:-3], headers)):
        assert not [s for s in find_secrets(text) if s[0] == "private_key"]


def test_repeated_lines_weigh_in_likeness(spark):
    rnd = random.Random(2)

    def text(n):
        return " ".join(f"w{rnd.randrange(10 ** 9)}" for _ in range(n))

    plain, other, line = text(1004), text(1004), text(5)
    pairs = [(plain, f"{plain} {f'{line} ' * 1000}"), (f"{plain} {f'{line} ' * 1000}", f"{other} {f'{line} ' * 1000}"),
             (f"{plain} {f'{line} ' * 20}", f"{plain} {f'{line} ' * 300}"), (f"{line} " * 70, f"{line} " * 50)]
    table = spark.createDataFrame([(n, *p) for n, p in enumerate(pairs)], "doc_id long, a string, b string")
    near = dict(map(tuple, weighted_fingerprints.signatures(table, ["doc_id"], ["a", "b"]).select(
        "doc_id", weighted_fingerprints.likeness(F.col("a_signature"), F.col("b_signature"))).collect()))
    for n, pair in enumerate(pairs):
        x, y = (Counter(zip(*(t.split()[k:] for k in range(5)))) for t in pair)
        assert near[n] == pytest.approx((x & y).total() / (x | y).total(), abs=0.15), n
