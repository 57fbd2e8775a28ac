"""Personal data: patterns, and terms that give away the persons behind them.

Patterns find mail addresses, network addresses, card and phone numbers.  Each distinct value is a
protected entity.  The corpus then shows which words near an entity reveal it: if a word hardly occurs
without the entity, reading the word is as good as reading the entity.  The pointwise mutual
information of the two, as a share of the entity's own information, measures that.  Words above the
disclosure threshold are treated as personal data too, wherever they stand.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.spans import SPANS, SPANS_ARROW, Span, in_order
from marketlake.llm.tables import stored, unused_name
from marketlake.llm.words import ALPHANUMERIC, in_slices, mix, slices, split_words, word_hashes

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "term")

#: Words on either side of an entity that may reveal it.
CONTEXT_WORDS = 8
#: Unrelated texts in which a word must accompany an entity before it counts as revealing.
MIN_CONTEXTS = 3
#: Share of an entity's information that a word may give away.
MAX_DISCLOSURE = 0.9
#: Share of a word's uses that must lie near the entity, however rare the entity is in the corpus.
MIN_SHARE = 0.3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_UPPER, _DOWN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _DOWN)

_CONTEXTS = "array<struct<entity:long,word:string>>"
_CONTEXTS_ARROW = pa.list_(pa.struct([("entity", pa.int64()), ("word", pa.string())]))

#: Samples of a text's runs of four words.  Lightly edited copies have most of them in common.
MARKS = 5


def passes_luhn(digits: str) -> bool:
    """Checksum of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            out.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(free, at + 1))
    return out


def find_personal_data(text: str) -> list[Span]:
    """All spans of ``PATTERN_KINDS`` in one text."""
    out = _emails(text)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def entity_contexts(text: str, spans: list[Span], context_words: int = CONTEXT_WORDS) -> list[dict]:
    """The words around each span, with the entity's hash."""
    out = []
    covered = [(s, e) for _, s, e in spans]
    for _, start, end in spans:
        value = re.sub(r"[\x20().-]", "", text[start:end]).translate(_TO_LOWER)
        entity = xxhash.xxh64_intdigest(value) - (1 << 63)
        reach = 40 * context_words
        before = list(_WORD.finditer(text, max(0, start - reach), start))[-context_words:]
        after = []
        for m in _WORD.finditer(text, end, end + reach):
            after.append(m)
            if len(after) == context_words:
                break
        out += [{"entity": entity, "word": m[0].translate(_TO_LOWER)}
                for m in (*before, *after) if not any(s < m.end() and m.start() < e for s, e in covered)]
    return out


def text_marks(texts: pa.Array) -> np.ndarray:
    """``MARKS`` samples of each text's runs of four words, by least hash; 0 for texts without words."""
    words = split_words(pc.fill_null(texts, ""), ALPHANUMERIC)
    hashes = word_hashes(words)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    runs = hashes.copy()
    for k in range(1, 4):
        inside = text[k:] == text[:-k]
        runs[:-k][inside] = (runs[:-k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:])[inside]
    filled = np.diff(words.first) > 0
    out = np.zeros((len(texts), MARKS), np.int32)
    if filled.any():
        for k in range(MARKS):
            least = np.minimum.reduceat(mix(runs + np.uint64(k + 1)), words.first[:-1][filled])
            out[filled, k] = mix(least).astype(np.uint32).view(np.int32)
    return out


def _spans_and_contexts(texts: pa.Array) -> pa.Array:
    spans, contexts = [], []
    for value in texts:
        plain = value.as_py() or ""
        own = find_personal_data(plain)
        spans.append(in_order(own, KINDS))
        contexts.append(entity_contexts(plain, own))
    marks = pa.array(list(text_marks(texts)), pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([pa.array(spans, SPANS_ARROW), pa.array(contexts, _CONTEXTS_ARROW), marks],
                                      ["spans", "contexts", "marks"])


def _found(text: Column) -> Column:
    """``spans`` of the pattern kinds, ``contexts`` and ``marks`` of a text column."""

    @F.arrow_udf(f"struct<spans:{SPANS},contexts:{_CONTEXTS},marks:array<int>>")
    def found(texts: pa.Array) -> pa.Array:
        return in_slices(_spans_and_contexts, texts)

    return found(text)


def _unrelated(mentions: DataFrame) -> DataFrame:
    """Texts with an entity that share less than half of the marks that are most frequent among its texts.

    Copies and lightly edited copies of one text share most marks, so they count as one text together.
    """
    texts = mentions.select("entity", "text_hash", "marks").distinct()
    marks = texts.select("entity", "text_hash", F.posexplode("marks").alias("k", "mark"))
    top = marks.groupBy("entity", "k", "mark").agg(F.count("*").alias("n")).groupBy("entity", "k").agg(
        F.max_by("mark", F.struct("n", "mark")).alias("top"))
    top = top.groupBy("entity").agg(F.array_sort(F.collect_list(F.struct("k", "top"))).alias("tops"))
    shared = F.size(F.filter(F.zip_with("marks", "tops", lambda m, t: m == t["top"]), lambda same: same))
    return texts.join(top, "entity").where(shared * 2 < MARKS).select("entity", "text_hash")


def revealing_terms(mentions: DataFrame, words: DataFrame, max_disclosure: float = MAX_DISCLOSURE,
                    min_contexts: int = MIN_CONTEXTS, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of ``entity`` and ``word`` where the word gives away more than ``max_disclosure`` of the entity.

    An entity's information grows with the corpus, so that share alone would ask ever less of a word.  At
    least ``min_share`` of the word's uses must lie near the entity as well.

    ``mentions`` has a row for each distinct text, entity and word near it, with ``copies`` of the text.
    ``words`` has the columns ``word`` and ``n``, its count in the corpus.
    """
    unrelated = _unrelated(mentions)
    near = mentions.join(unrelated, ["entity", "text_hash"]).groupBy("entity", "word").agg(
        F.count_distinct("marks").alias("contexts")).where(F.col("contexts") >= min_contexts - 1)
    near = stored(near, "candidate_terms")
    together = mentions.groupBy("entity", "word").agg(F.sum("copies").alias("together"))
    seen = mentions.groupBy("entity").agg((F.sum("copies") / CONTEXT_WORDS / 2).alias("seen"))
    total = words.agg(F.sum("n").alias("total"))
    informed = near.join(together, ["entity", "word"]).join(seen, "entity").join(words, "word").join(F.broadcast(total))
    entity_information = -F.log(F.least(F.col("seen") / F.col("total"), F.lit(0.5)))
    share = F.least(F.col("together") / F.col("n"), F.lit(1.0))
    shared_information = F.log(share) + entity_information
    return informed.where(share >= min_share).where(shared_information > max_disclosure * entity_information).select("entity", "word")


def _word_counts(texts: DataFrame, text: str) -> DataFrame:
    lower = F.translate(F.col(text), _UPPER, _DOWN)
    words = texts.select(F.explode(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")).alias("word"))
    return words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))


_PLACES = "array<struct<word:string,start:int,end:int>>"
_PLACES_ARROW = pa.list_(pa.struct([("word", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _probes(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each word hash in a table whose size is a power of two."""
    mask = np.uint64(len(table) - 1)
    return words & mask, words >> np.uint64(32) & mask


def _word_table(words: DataFrame) -> np.ndarray:
    """A table that tells most other words from the given ones."""
    given = words.toArrow()["word"].cast(pa.string())
    table = np.zeros(1 << max(16, (16 * len(given)).bit_length()), bool)
    for chunk in given.chunks:
        for part in slices(chunk):
            for place in _probes(word_hashes(split_words(part, ALPHANUMERIC)), table):
                table[place] = True
    return table


def _places_in(table: np.ndarray, texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    words = split_words(texts, ALPHANUMERIC)
    first, second = _probes(word_hashes(words), table)
    hits = np.flatnonzero(table[first] & table[second])
    points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    bounds = np.searchsorted(hits, words.first)
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    opens = np.cumsum(sizes) - sizes
    out: list[list[dict]] = []
    for k, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        covered = [(s, e) for _, s, e in find_personal_data(texts[k].as_py())] if hi > lo else []
        places = [(words.data[words.starts[i]:words.ends[i]].tobytes().decode(), int(points[words.starts[i]] - opens[k]),
                   int(points[words.ends[i]] - opens[k])) for i in hits[lo:hi]]
        out.append([{"word": w, "start": s, "end": e} for w, s, e in places if not any(a < e and s < b for a, b in covered)])
    return pa.array(out, _PLACES_ARROW)


def _word_places(text: Column, table: Broadcast) -> Column:
    """Where words of the table, and a few others, stand outside the pattern kinds."""

    @F.arrow_udf(_PLACES)
    def places(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: _places_in(table.value, part), texts)

    return places(text)


def _term_spans(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """Spans of revealing terms, as one array for each distinct text that has some.

    A term is marked in all texts: it discloses most where the entity itself is not named.
    """
    mentions = stored(found.select("text_hash", "marks", F.explode("contexts").alias("c"))
                      .groupBy("text_hash", "marks", "c.entity", "c.word")
                      .agg(F.count("*").alias("copies")), "entity_contexts")
    terms = revealing_terms(mentions, stored(_word_counts(docs, text), "word_counts"))
    words = stored(terms.select("word").distinct(), "revealing_words")
    table = docs.sparkSession.sparkContext.broadcast(_word_table(words))
    hashed = F.xxhash64(F.coalesce(text, F.lit("")))
    places = docs.select(hashed.alias("text_hash"), F.explode(_word_places(F.col(text), table)).alias("p"))
    spans = places.select("text_hash", "p.*").join(words, "word").select(
        "text_hash", F.struct(F.lit("term").alias("kind"), "start", "end").alias("span")).distinct()
    return stored(spans.groupBy("text_hash").agg(F.collect_list("span").alias("terms")), "revealing_spans")


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key and ``spans`` of every row of ``docs``: patterns and revealing terms, by start.

    Null and empty texts have no spans; repeated rows each get a row.  The corpus statistics
    cover all of ``docs``.
    """
    hashed = F.xxhash64(F.coalesce(text, F.lit("")))
    found = stored(docs.select(F.col(key), hashed.alias("text_hash"), _found(F.col(text)).alias("f"))
                   .select(key, "text_hash", "f.*"), "personal_data")
    terms = _term_spans(docs, found, text)
    joined = found.join(terms, "text_hash", "left")
    order = F.array_sort(F.transform(F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))), lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"])))
    spans = F.transform(order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end")))
    return joined.select(key, spans.alias("spans"))


def sanitise(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind; revealing terms by ``<number>`` or ``<name>``, or by nothing.

    Of overlapping spans, the first is replaced and the rest of the others removed.
    """
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end <= at:
            continue
        if start >= at:
            word = text[start:end]
            general = ("<number>" if word.isdigit() else "<name>" if word[:1].isupper() else "") \
                if kind == "term" else f"<{kind}>"
            out += [text[at:start], general]
        at = end
    return "".join(out) + text[at:]


def _without_spans(texts: pa.Array, terms: pa.Array) -> pa.Array:
    out = []
    for value, spans in zip(texts, terms):
        plain = value.as_py()
        own = find_personal_data(plain or "") + [(t["kind"], t["start"], t["end"]) for t in spans.as_py() or ()]
        out.append(sanitise(plain, own) if own else plain)
    return pa.array(out, pa.string())


def _sanitised(text: Column, terms: Column) -> Column:
    """Texts without personal data and without the ``terms`` found to reveal it."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, more: pa.Array) -> pa.Array:
        return in_slices(_without_spans, texts, more)

    return replaced(text, terms)


def remove_personal_data(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """Replace personal data in the text of every row and set ``length``, if given, to the new text's.

    Null texts stay null.  Rows, their number and all other columns stay as they are.
    """
    hashed = F.xxhash64(F.coalesce(text, F.lit("")))
    found = docs.select(hashed.alias("text_hash"), _found(F.col(text)).alias("f")).select("text_hash", "f.*")
    terms = _term_spans(docs, found, text)
    key, more = unused_name(docs, "text_hash"), unused_name(docs, "terms")
    terms = terms.select(F.col("text_hash").alias(key), F.col("terms").alias(more))
    out = docs.withColumn(key, hashed).join(terms, key, "left").withColumn(text, _sanitised(F.col(text), F.col(more)))
    if length:
        out = out.withColumn(length, F.coalesce(F.char_length(text).cast("long"), F.col(length)))
    return out.select(*docs.columns)
