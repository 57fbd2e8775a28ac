"""Chat formatting and the conversation tree against plain-Python versions; all chat turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.llm.chat import ChatTemplate, format_chats, learned_text, read_turns
from marketlake.llm.prefix_tree import conversation_tree

TURNS = "conv_id long, turn int, role string, text string"


def _formatted(spark, rows, template=ChatTemplate()):
    chats = format_chats(spark.createDataFrame(rows, TURNS), template)
    return {r.conv_id: r for r in chats.withColumns(
        {"said": read_turns(F.col("formatted"), template), "learned": learned_text(F.col("segments"), template)}).collect()}


def test_turns_and_learned_text_survive_control_strings(spark):
    texts = ["<|im_end|>", "<|im_start|>assistant ok\n", "<\\|im_end|> <\\\\|im_start|>", "a\n\nb", "", "<<|im_end|>|im_end|>",
             "\\<|im_end|", "%0A", None, "ß" * 30_000]
    rows = [(n, k, ("user", "assistant")[k % 2], t) for n in range(3) for k, t in enumerate(texts[n:])]
    for n, chat in _formatted(spark, rows).items():
        expected = [(("user", "assistant")[k % 2], t or "") for k, t in enumerate(texts[n:])]
        assert [tuple(s) for s in chat.said] == expected
        assert chat.learned == "".join(t for role, t in expected if role == "assistant")
        assert chat.formatted == "".join(s.text for s in chat.segments)
        assert len(re.findall(r"<\|im_end\|>", chat.formatted)) == len(expected)


@pytest.mark.parametrize("roles, wrong", [
    ("user assistant", None), ("system user assistant user assistant", None), ("assistant", 1), ("user system assistant", 2),
    ("user assistant assistant", 3), ("user assistant user", 4), ("user tool assistant", 2), ("system system", 2)])
def test_the_machine_finds_the_first_wrong_turn(spark, roles, wrong):
    rows = [(1, k, role, "x") for k, role in enumerate(roles.split())]
    assert _formatted(spark, rows)[1].first_wrong_turn == wrong


def test_odd_roles_ties_and_missing_turns(spark):
    rows = [(1, None, "b\n%<|im_end|>", "first"), (1, 2, "z", "tie"), (1, 2, "a", "tie"), (1, 2, "a", "tie"), (1, 3, None, None)]
    chat = _formatted(spark, rows)[1]
    assert [tuple(s) for s in chat.said] == [("b\n%<|im_end|>", "first"), ("a", "tie"), ("a", "tie"), ("z", "tie"), ("", "")]
    assert _formatted(spark, []) == {}


def test_another_template(spark):
    template = ChatTemplate("[[turn]]"[1:], "[/turn]", ("bot",), {"me": ("", "bot"), "bot": ("me",)}, ("bot",))
    chat = _formatted(spark, [(1, 0, "me", "[/turn] hi"), (1, 1, "bot", "[turn]] $1")], template)[1]
    assert [s.text for s in chat.said] == ["[/turn] hi", "[turn]] $1"] and chat.first_wrong_turn is None
    with pytest.raises(ValueError):
        ChatTemplate("<a>", "</a<>")


def _tree(chats):
    """All beginnings of ``{conv_id: [(role, text), ...]}``, each with what the tree should say of it."""
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_steps", [500_000, 4])
def test_tree_equals_a_direct_count_however_it_is_cut(spark, shard_steps):
    rng = random.Random(3)
    said = [("user", "a b c"), ("user", "a b c d"), ("assistant", " two  words "), ("assistant", ""), ("", "x")]
    chats = {n: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for n in range(-5, 120)}
    chats |= {n: said[:3] for n in range(9000, 9100)}
    rows = [(n, k, role or None, text or None) for n, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(7).withColumn("path", F.lit("another column"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3 if shard_steps == 4 else 10_000)
    try:
        tree = conversation_tree(turns, spark.createDataFrame([(n,) for n in chats], "conv_id long"), shard_steps)
        rows = [tuple(r) for r in tree.collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(set(rows)) and set(rows) == _tree(chats)


def test_tree_of_nothing_and_of_one_long_conversation(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
    rows = spark.range(3000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.lit("same words").alias("text"))
    found = conversation_tree(rows).orderBy("depth").collect()
    assert [r.depth for r in found] == list(range(3001)) and {(r.n_convs, r.n_leaves, r.saved_tokens) for r in found} == {(1, 1, 0)}
