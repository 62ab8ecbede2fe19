"""Personal data in texts: strict patterns, and identifiers found by the words that introduce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import with_evaluated
from tidemark.session import scratch_table

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the look-behinds keep each search linear in the text; the matches
# are those of the plain patterns:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)       each part at most 255
#   card   [0-9]([ -]?[0-9])+                         13 to 19 digits with a right check digit
#   phone  \+[0-9][ ().0-9-]+[0-9]                    9 to 15 digits
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

GAP = "\uFFFC"
"""Stands for each character of a strict match while the rest of a text is searched."""

_BLANK = rf"\x20\x09-\x0D{GAP}"
_WORD, _AT = rf"[^{_BLANK}]", r"\((?i:at)\)"
_ADDRESS = (rf"(?:{_WORD}++\x20{_AT}\x20{_WORD}++"
            rf"|[^{_BLANK}@(]*+(?:\((?!(?i:at)\))[^{_BLANK}@(]*+)*+(?:@|{_AT}){_WORD}*+)")
_NUMBER = rf"[^{_BLANK}0-9]*+[0-9]{_WORD}*+"
MENTION = rf"{GAP}++|(?<!{_WORD})(?:{_ADDRESS}|{_NUMBER}(?:(?<![,;])\x20(?!{_ADDRESS}){_NUMBER})*+)"
"""What an identifier may look like: a strict match, a word with @ or (at), or neighbouring words that each hold a digit."""

EDGES = "\"'`.,;:!?<>[]{}=*/|"
SPACES = "\t\n\r\x0b\x0c"

RUN, BLOCK = 256, 4096
"""Matches, and code points, that are handled together in a text that has many."""

PLAUSIBLE = {"email": r"@|.\(at\).", "ip": r"[0-9a-fA-F]*[.:][0-9a-fA-F]*[.:][0-9a-fA-F]", "card": r"(?:[0-9][^0-9]?){12}",
             "phone": r"(?:[0-9][^0-9]{0,2}){6}"}
"""The least that a text found by its context must hold to be of a kind."""

MIN_VALUES, MIN_PRECISION = 5, 0.8
"""A context is trusted with so many known identifiers of a kind, and this share of all that it introduces."""


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last_words(text: Column) -> Column:
    """The last two words of a text with one space between, or the only one."""
    spaced = F.rtrim(F.translate(text, SPACES, " " * len(SPACES)))
    last = F.substring_index(spaced, " ", -1)
    rest = F.rtrim(F.substr(spaced, F.lit(1), F.length(spaced) - F.length(last)))
    return F.ltrim(F.concat(F.substring_index(rest, " ", -1), F.lit(" "), last))


def _matches(text: Column, pattern: str, words: bool = False) -> Column:
    """Every match as (start, stop, value, before); places count code points.

    With ``words``, ``before`` has the last two words since the match before, else it is empty.

    Places are running sums of lengths. They are taken over runs of :data:`RUN` matches and
    then over the runs, so that a text with very many matches takes time in proportion to them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("before"), found.alias("value"))
    match = "struct<start:int,stop:int,value:string,before:string>"
    nothing = lambda kind: F.struct(F.lit(0).alias("at"), F.lit([]).cast(f"array<{kind}>").alias("all"))
    runs = _bound(pairs, lambda pairs: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(pairs) / RUN).cast("int")),
        lambda n: F.aggregate(F.slice(pairs, n * RUN + 1, F.lit(RUN)), nothing(match), lambda state, pair: _advance(state, pair, words))))
    placed = F.aggregate(runs, nothing(f"struct<at:int,all:array<{match}>>"), lambda state, run: F.struct(
        (state["at"] + run["at"]).alias("at"),
        F.concat(state["all"], F.array(F.struct(state["at"].alias("at"), run["all"].alias("all")))).alias("all")))
    return F.flatten(F.transform(placed["all"], lambda run: F.transform(run["all"], lambda m: F.struct(
        (run["at"] + m["start"]).alias("start"), (run["at"] + m["stop"]).alias("stop"), m["value"].alias("value"),
        m["before"].alias("before")))))


def _advance(state: Column, pair: Column, words: bool) -> Column:
    start = state["at"] + F.length(pair["before"])
    stop = start + F.length(pair["value"])
    match = F.struct(start.alias("start"), stop.alias("stop"), pair["value"].alias("value"),
                     (_last_words(pair["before"]) if words else F.lit("")).alias("before"))
    return F.struct(stop.alias("at"), F.concat(state["all"], F.array(match)).alias("all"))


def _by_block(spans: Column, length: Column) -> Column:
    """For each :data:`BLOCK` code points of a text, the spans that reach into them."""
    return F.transform(F.sequence(F.lit(0), F.floor(length / BLOCK).cast("int")), lambda n: F.filter(
        spans, lambda s: (s.start < (n + 1) * BLOCK) & (s.stop > n * BLOCK)))


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _small(part: Column) -> Column:
    number = F.ltrim(part, F.lit("0"))
    return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))


def _check_digit(value: Column) -> Column:
    """True if the digits pass the Luhn check: from the right, every second one is doubled."""
    digits = F.reverse(F.split(_digits(value), ""))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans (kind, start, stop) of the strict patterns, in the order of :data:`KINDS`, then of start.

    ``kind`` is the place in that list. Kinds are searched independently, so spans of
    different kinds may overlap.
    """
    none = F.lit([]).cast("array<struct<start:int,stop:int,value:string,before:string>>")
    numbers = text.rlike("[0-9]")
    length = lambda m: F.length(_digits(m.value))
    found = [
        F.when(text.contains("@"), _matches(text, EMAIL)).otherwise(none),
        F.filter(F.when(numbers, _matches(text, IP)).otherwise(none), lambda m: F.forall(F.split(m.value, r"\."), _small)),
        F.filter(F.when(numbers, _matches(text, CARD)).otherwise(none),
                 lambda m: F.when(length(m).between(13, 19), _check_digit(m.value)).otherwise(False)),
        F.filter(F.when(text.contains("+"), _matches(text, PHONE)).otherwise(none), lambda m: length(m).between(9, 15))]
    return F.concat(*[_as_spans(matches, kind) for kind, matches in enumerate(found)])


def _as_spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda m: F.struct(
        F.lit(kind).alias("kind"), m.start.alias("start"), m.stop.alias("stop")))


def _parts(text: Column, spans: Column) -> Column:
    """The text in blocks (text, begin, spans), each with the spans that reach into it, in the order of start."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind"))))
    blocks = _bound(ordered, lambda ordered: _by_block(ordered, F.length(text)))
    return F.transform(blocks, lambda spans, n: F.struct(
        F.substr(text, n * BLOCK + 1, F.lit(BLOCK)).alias("text"), (n * BLOCK).alias("begin"), spans.alias("spans")))


def _without_spans(part: Column) -> Column:
    """The text of a block with :data:`GAP` for each character of its spans."""
    def hide(done: Column, s: Column) -> Column:
        start = F.greatest(done["at"], s.start - part["begin"])
        stop = F.greatest(start, F.least(s.stop - part["begin"], F.lit(BLOCK)))
        return F.struct(stop.alias("at"), F.concat(
            done["text"], F.substr(part["text"], done["at"] + 1, start - done["at"]), F.repeat(F.lit(GAP), stop - start)).alias("text"))

    return F.aggregate(part["spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), hide,
                       lambda done: F.concat(done["text"], F.substr(part["text"], done["at"] + 1)))


def _mentions(text: Column, spans: Column) -> Column:
    """Possible identifiers (start, stop, value, contexts, kind); kind is null where no strict pattern matches.

    The strict matches are cut out first, so that what stands beside them is a mention of its own.
    """
    def mention(m: Column) -> Column:
        start = m.start + F.length(m.value) - F.length(F.ltrim(m.value, F.lit(EDGES)))
        value = F.btrim(m.value, F.lit(EDGES))
        words = F.lower(m.before)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), F.lower(value).alias("value"),
                        F.array_distinct(F.array(words, F.substring_index(words, " ", -1))).alias("contexts"))

    def with_kind(m: Column, parts: Column) -> Column:
        first = F.floor(m.start / BLOCK).cast("int")
        near = F.slice(parts, first + 1, F.floor(m.stop / BLOCK).cast("int") - first + 1)
        here = F.filter(F.flatten(F.transform(near, lambda p: p.spans)), lambda s: (s.start < m.stop) & (s.stop > m.start))
        strict = F.substr(F.array_join(F.transform(near, lambda p: p.text), ""), m.start - first * BLOCK + 1, m.stop - m.start)
        return F.struct(m.start.alias("start"), m.stop.alias("stop"),
                        F.when(m.value.startswith(GAP), F.lower(strict)).otherwise(m.value).alias("value"),
                        m.contexts.alias("contexts"), F.array_min(F.transform(here, lambda s: s.kind)).alias("kind"))

    def found(parts: Column) -> Column:
        rest = F.when(F.size(spans) > 0, F.array_join(F.transform(parts, _without_spans), "")).otherwise(text)
        mentions = _bound(rest, lambda rest: F.transform(_matches(rest, MENTION, words=True), mention))
        return F.transform(F.filter(mentions, lambda m: F.length(m.value) > 0), lambda m: with_kind(m, parts))

    return F.coalesce(F.when(text.rlike(rf"[0-9@]|{_AT}"), _bound(_parts(text, spans), found)), F.array())


def discovered_spans(mentions: DataFrame) -> DataFrame:
    """Identifiers that the strict patterns miss: doc_id, text_hash, kind, start and stop.

    ``mentions`` has doc_id, text_hash, start, stop, value, contexts and kind. Values with a
    kind are the seeds. In each round, the contexts (the one or two words before a mention)
    are scored by the values that they introduce: a context that introduces enough known
    identifiers of one kind, and little else, is trusted. A value unknown so far takes the
    kind of its trusted contexts if these are right with a chance of :data:`MIN_PRECISION`
    together, and is a seed of the next round wherever it stands. The last round is the
    first that finds nothing.
    """
    edges = scratch_table(mentions.select("value", "kind", F.explode("contexts").alias("context"))
                          .where("context <> ''").groupBy("context", "value").agg(F.min("kind").alias("kind")), "contexts")
    known = edges.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind"))
    known = scratch_table(known, "identifiers")
    seeds = known
    plausible = F.coalesce(*[F.when(F.col("guess") == kind, F.col("value").rlike(PLAUSIBLE[name]))
                             for kind, name in enumerate(KINDS)])
    while True:  # ends, as every round but the last makes more of the values known
        labelled = edges.drop("kind").join(known, "value", "left")
        total = F.count("*")
        counts = F.array(*[F.struct(F.count_if(F.col("kind") == k).alias("n"), F.lit(k).alias("guess")) for k in range(len(KINDS))])
        trusted = (labelled.groupBy("context").agg(F.array_max(counts).alias("best"), total.alias("total"))
                   .select("context", "best.guess", "best.n", (F.col("best.n") / F.col("total")).alias("precision"))
                   .where((F.col("n") >= MIN_VALUES) & (F.col("precision") >= MIN_PRECISION)))
        wrong = F.sum(F.log(F.greatest(1 - F.col("precision"), F.lit(1e-6))))
        new = (labelled.where("kind is null").join(trusted, "context").groupBy("value", "guess").agg(wrong.alias("wrong"))
               .where(plausible & (1 - F.exp("wrong") >= MIN_PRECISION))
               .groupBy("value").agg(F.min_by("guess", F.struct("wrong", "guess")).alias("kind")))
        new = scratch_table(new, "identifiers")
        if new.isEmpty():
            break
        known = known.union(new)
    added = known.join(seeds, "value", "left_anti").withColumnRenamed("kind", "guess")
    return (mentions.where("kind is null").join(added, "value")
            .select("doc_id", "text_hash", F.col("guess").alias("kind"), "start", "stop").distinct())


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, spans and mentions of each text, without the text."""
    text = F.coalesce("text", F.lit(""))
    found = with_evaluated(docs.select("doc_id", text.alias("text")), {"spans": base_spans(F.col("text"))})
    return scratch_table(found.select("doc_id", F.xxhash64("text").alias("text_hash"), "spans",
                                      _mentions(F.col("text"), F.col("spans")).alias("mentions")), "personal-data")


def _discovered(scanned: DataFrame) -> DataFrame:
    """The discovered spans of each text, as ``more``."""
    mentions = scanned.select("doc_id", "text_hash", F.inline("mentions"))
    return discovered_spans(mentions).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("kind", "start", "stop")).alias("more"))


_SAME = "doc_id <=> _id and text_hash = _hash"


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, spans of the strict patterns, and all_spans with those found by context.

    A span is (kind, start, stop), with code-point places and the end exclusive; both lists
    are in the order of :data:`KINDS`, then of start. A null text is an empty one, repeated
    rows have the same spans, and other columns are ignored.
    """
    scanned = _scan(docs)
    joined = scanned.join(_discovered(scanned), F.expr(_SAME), "left")
    return joined.select("doc_id", "spans", F.array_sort(F.concat("spans", F.coalesce("more", F.array()))).alias("all_spans"))


def _written(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.stop)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                        _written(F.col("all_spans")).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with ``[EMAIL]`` and the like for each span; of overlapping spans, the first names the gap."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    def mask(part: Column) -> Column:
        # A span that began in an earlier block has its name there.
        return F.aggregate(part["spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda done, s: F.struct(
            F.greatest(done["at"], s.stop - part["begin"]).alias("at"),
            F.when(s.start - part["begin"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], F.substr(part["text"], done["at"] + 1, s.start - part["begin"] - done["at"]),
                F.get(names, s.kind))).alias("text")),
            lambda done: F.concat(done["text"], F.substr(part["text"], done["at"] + 1)))

    return F.when(F.size(spans) > 0, F.array_join(F.transform(_parts(text, spans), mask), "")).otherwise(text)


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents with their personal data masked, and n_chars, if there, counted anew.

    Other columns may have any names.
    """
    scanned = _scan(docs)
    found = scanned.join(_discovered(scanned), F.expr(_SAME), "left").select(
        F.col("doc_id").alias("_id2"), F.col("text_hash").alias("_hash2"),
        F.concat("spans", F.coalesce("more", F.array())).alias("_spans")).where("size(_spans) > 0").dropDuplicates(["_id2", "_hash2"])
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    masked = rows.join(found, F.expr("row.doc_id <=> _id2 and hash = _hash2"), "left")
    masked = masked.withColumn("masked", F.when(F.col("_spans").isNotNull(), _masked(F.col("row.text"), F.col("_spans")))
                               .otherwise(F.col("row.text")))
    made = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return masked.select(*[made.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
