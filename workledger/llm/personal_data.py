"""Personal data in texts: fixed forms, and forms learned from their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms are found first. They are also the seeds of a bootstrap: the words before
an entity make a lexical pattern ("mobile number:" before a phone number), and
Spark scores the graph of patterns and values in passes. A pattern is trusted
when most of the different values after it are known entities of one kind;
values after a trusted pattern that look like that kind, such as a phone number
without its country code, become known entities themselves and support further
patterns in the next pass.

Positions are code points, ends exclusive. A null text is an empty one and
repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import stored

KINDS = ("email", "ip", "card", "phone")
SUPPORT, TRUST = 5, 0.8
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
RUN = re.compile(r"[^\s\"'<>]*+(?:[ ][(0-9][0-9().-]*+)*+")
START = "start"  # stands for the start of a text among the hashes of its words
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Works outwards from each "@", so that long runs of letters cost no more than others."""
    end = 0
    for m in HOST.finditer(text):
        name = text[max(end, text.rfind("@", end, m.start()) + 1):m.start()]
        if size := len(name) - len(name.rstrip(LOCAL)):
            end = m.end()
            yield m.start() - size, end, "email"


def fixed_forms(text: str) -> list[Span]:
    """Entities in their usual forms, by start, then kind."""
    found = list(emails(text)) if "@" in text else []
    found += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in NUMBER.finditer(text):
        if 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def alike(value: str) -> str | None:
    """The kind that an unknown value could be, by its looks."""
    digits = sum("0" <= c <= "9" for c in value)
    if "@" in value[1:-1]:
        return "email"
    if any(c.isalpha() for c in value) or digits < 7:
        return None
    return "card" if digits > 15 else "ip" if value.count(".") == 3 and digits <= 12 and " " not in value else "phone"


def unknown_values(text: str, known: list[Span]) -> list[Span]:
    """Values that resemble an entity but aren't in a usual form, clear of the ``known`` ones."""
    out, taken, at = [], sorted(known), 0
    for m in re.finditer(r"[0-9@]", text):
        if m.start() < at:
            continue
        begin = max(at, max(text.rfind(c, at, m.start()) for c in " \n\t\r\"'<>") + 1)
        run = RUN.match(text, begin)
        at = max(run.end(), m.end())
        start, value = begin, run[0]
        start += len(value) - len(value := value.lstrip("([{:=#*$%&|!?,.;-"))
        value = value.rstrip(")]}:=#*$%&|!?,.;-(")
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if (kind := alike(value)) and not (taken and taken[0][0] < start + len(value)):
            out.append((start, start + len(value), kind))
    return out


def contexts(text: str, starts: set[int]) -> dict[int, list[str]]:
    """Patterns that a value at each of ``starts`` occurs in: the word before it, and the two words before it.

    The start of the text counts as a word. Hashes stand for the words, so that
    values within one very long word cost no more than others.
    """
    out, closed, word, size, at = {}, [START], xxhash.xxh3_64(), 0, 0
    for start in sorted(starts):
        pieces = re.split(r"\s+", re.sub(r"[0-9]", "0", text[at:start].lower()))
        for i, piece in enumerate(pieces[:1] + pieces[1:][-3:]):  # words further back are in no pattern
            if i:
                closed = [*closed, word.hexdigest()][-2:] if size else closed
                word, size = xxhash.xxh3_64(), 0
            word.update(piece.encode("utf-8", "replace"))
            size += len(piece)
        last = [*closed, word.hexdigest()][-2:] if size else closed
        out[start], at = list(dict.fromkeys([last[-1], " ".join(last)])), start
    return out


def mentions(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and found of each text: start, stop, kind, fixed (in a usual form), value (a hash), patterns."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column("text").to_pylist():
                known = fixed_forms(text) if re.search("[0-9@]", text) else []
                spans = [(s, True) for s in known] + [(s, False) for s in (unknown_values(text, known) if re.search("[0-9@]", text) else [])]
                patterns = contexts(text, {a for (a, _, _), _ in spans})
                rows.append([{"start": a, "stop": z, "kind": kind, "fixed": fixed,
                              "value": xxhash.xxh3_64_intdigest(text[a:z]) - (1 << 63), "patterns": patterns[a]}
                             for (a, z, kind), fixed in spans])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_hash"), pa.array(rows, layout)], ["doc_id", "text_hash", "found"])

    layout = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string()), ("fixed", pa.bool_()),
                                 ("value", pa.int64()), ("patterns", pa.list_(pa.string()))]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(find, "doc_id long, text_hash long, found array<struct<start long, stop long, kind string, fixed boolean, "
                                  "value long, patterns array<string>>>")


def trusted_patterns(found: DataFrame, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """kind and pattern of the contexts that mark personal data, from the result of ``mentions``.

    Passes go on until one adds no known value.
    """
    each = found.select(F.explode("found").alias("m")).select("m.kind", "m.fixed", "m.value", F.explode("m.patterns").alias("pattern"))
    graph = stored(each.groupBy("pattern", "kind", "value").agg(F.max("fixed").alias("fixed")), "patterns")
    known = graph.where("fixed").select("kind", "value").distinct()
    before, size = -1, known.count()
    while size > before:
        marked = graph.join(known.withColumn("known", F.lit(1)), ["kind", "value"], "left")
        scores = marked.groupBy("pattern", "kind").agg(F.count("*").alias("values"), F.count("known").alias("seeds"))
        every = scores.groupBy("pattern").agg(F.sum("values").alias("all"))
        patterns = stored(scores.join(every, "pattern").where((F.col("seeds") >= support) & (F.col("seeds") >= trust * F.col("all")))
                          .select("kind", "pattern"), "trusted")
        known = stored(known.unionByName(graph.join(patterns, ["kind", "pattern"]).select("kind", "value")).distinct(), "known")
        before, size = size, known.count()
    return patterns


def learned_spans(found: DataFrame) -> DataFrame:
    """doc_id, text_hash and learned (start, stop, kind) of the texts in which trusted patterns find more."""
    more = found.where(F.exists("found", lambda m: ~m["fixed"])).select("doc_id", "text_hash", F.explode("found").alias("m"))
    more = more.where("not m.fixed").select("doc_id", "text_hash", "m.*").withColumn("pattern", F.explode("patterns"))
    hits = more.join(trusted_patterns(found), ["kind", "pattern"])
    return hits.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "stop", "kind")).alias("learned"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, base and learned spans (start, stop, kind) of each document."""
    found = stored(mentions(docs), "mentions")
    f, more = found.alias("f"), learned_spans(found).alias("m")
    same = F.col("f.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("f.text_hash") == F.col("m.text_hash"))
    base = F.transform(F.filter("found", lambda m: m["fixed"]),
                       lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"), m["kind"].alias("kind")))
    return f.join(more, same, "left").select("f.doc_id", "f.text_hash", base.alias("base"), F.coalesce("learned", F.array()).alias("learned"))


def mask(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in square brackets, and n_chars to match.

    ``spans`` is the result of ``find_personal_data`` for the same documents.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for text, spans in zip(b.column(text_at).to_pylist(), b.column(b.num_columns - 1).to_pylist(), strict=True):
                out, at = [], 0
                for s in sorted(spans or [], key=lambda s: (s["start"], -s["stop"])):
                    if s["start"] >= at:
                        out += [text[at:s["start"]], f"[{s['kind']}]"]
                    at = max(at, s["stop"])
                texts.append("".join([*out, text[at:]]) if out else text)
            columns = b.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            if size_at is not None:
                columns[size_at] = pa.array([None if t is None else len(t) for t in texts], columns[size_at].type)
            yield pa.RecordBatch.from_arrays(columns, b.schema.names[:-1])

    text_at = docs.columns.index("text")
    size_at = docs.columns.index("n_chars") if "n_chars" in docs.columns else None
    marked = spans.where("size(base) + size(learned) > 0").select("doc_id", "text_hash", F.concat("base", "learned").alias("spans"))
    d, s = docs.alias("d"), marked.dropDuplicates(["doc_id", "text_hash"]).alias("s")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("s.text_hash"))
    return d.join(s, same, "left").select("d.*", "s.spans").mapInArrow(replace, docs.schema)
