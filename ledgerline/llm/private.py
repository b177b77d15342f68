"""Removal of personal data and of the words that give it away.

Addresses and numbers are found by pattern. Then the corpus tells how strongly other words reveal
them: a word that keeps company with one address in differing contexts, and with little else, carries
much of the information that names its owner. Such words are generalised or removed in every document
that holds the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns in the order of their kinds. The guards before a match keep the search linear in long
#: runs of letters or digits; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
_SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"
#: Characters on either side of a mention that are its context.
CONTEXT = 80


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a real one."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def spans_of(text: Column, pattern: Column, rank: int, kind: str) -> Column:
    """Every match of ``pattern`` with its place in code points, end exclusive.

    The lengths of the parts between the matches give the places.
    """
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(values, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), none, place, lambda done: done["spans"])


def base_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers of a text, by start and then by kind."""
    none = F.array().cast(f"array<{_SPAN}>")
    needs = {"email": "@", "phone": "+"}
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(spans_of(text, F.lit(pattern), rank, kind), lambda s: _holds(kind, s["value"]))
        found.append(F.when(text.contains(needs[kind]) if kind in needs else text.rlike("[0-9]"), spans).otherwise(none))
    return F.when(text.rlike("[0-9@]"), F.array_sort(F.flatten(F.array(*found)))).otherwise(none)


def _terms(text: Column) -> Column:
    """Distinct lower-case words of three letters or more."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) >= 3)


def disclosing_terms(marked: DataFrame, support: int = 3, generalise: float = 0.6, remove: float = 0.9) -> DataFrame:
    """For every document with personal data, the words that give it away: id and terms.

    ``marked`` has id, text and base spans. A word needs ``support`` distinct contexts with a value, so
    copies of a passage prove nothing. Its disclosure is the pointwise mutual information of word and
    value as a share of the value's own information, all counted in distinct texts; the two thresholds
    decide between a general word in its place and none.
    """
    marked = marked.withColumn("content", F.xxhash64("text"))
    mentions = marked.where(F.size("base") > 0).select("id", "content", "text", F.explode("base").alias("span"))
    # One character more than the context tells whether its edge cuts a word.
    start, end = F.col("span.start"), F.col("span.end")
    before = F.regexp_replace(F.substring("text", start - CONTEXT, F.lit(CONTEXT + 1)), r"^(?:\p{L}+|\P{L})", "")
    before = F.when(start > CONTEXT, before).otherwise(F.substring("text", F.lit(1), start))
    after = F.substring("text", end + 1, F.lit(CONTEXT + 1))
    after = F.when(F.length(after) > CONTEXT, F.regexp_replace(after, r"(?:(?<!\p{L})\p{L}+|\P{L})\z", "")).otherwise(after)
    near = F.regexp_replace(F.concat(before, F.lit(" "), after), PATTERNS["email"], " ")
    mentions = mentions.select("id", "content", F.col("span.value").alias("value"), near.alias("near"))
    contexts = mentions.select("value", "near", "content").distinct()
    proof = F.countDistinct("near").alias("contexts")
    values = contexts.groupBy("value").agg(proof, F.countDistinct("content").alias("n_value")).where(F.col("contexts") >= support).drop("contexts")
    together = contexts.select("value", "near", "content", F.explode(_terms(F.col("near"))).alias("term"))
    together = together.groupBy("value", "term").agg(proof, F.countDistinct("content").alias("n_both")).where(F.col("contexts") >= support).drop("contexts")
    texts = marked.select("content", "text").dropDuplicates(["content"])
    corpus = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    size = float(max(1, marked.select("content").distinct().count()))
    pairs = together.join(values, "value").join(corpus, "term")
    shared = F.log(F.col("n_both") * size / (F.col("n_term") * F.col("n_value")))
    own = F.log(F.lit(size) / F.col("n_value"))
    pairs = pairs.select("value", "term", F.when(own > 0, shared / own).otherwise(0.0).alias("disclosure"))
    pairs = pairs.where(F.col("disclosure") >= generalise)
    found = mentions.select("id", "value").distinct().join(pairs, "value").groupBy("id", "term").agg(F.max("disclosure").alias("most"))
    removed = F.when(F.col("most") >= remove, F.col("term"))
    return found.groupBy("id").agg(F.collect_list("term").alias("terms"), F.collect_list(removed).alias("removed"))


def private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with id, text, base, added and removed.

    ``base`` are the spans found by pattern and ``added`` those of disclosing words, of which the
    ones in ``removed`` leave no trace. A null text counts as empty and has no span. Rows that share
    an id share their disclosing words; rows with a null id get none.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A one-element inline finds the base spans once for all that reads them.
    marked = rows.select(F.inline(F.array(F.struct("row", "id", base_spans(F.col("text")).alias("base")))))
    whole = F.coalesce(F.col(f"row.`{text}`"), F.lit("")).alias("text")
    # Only a document with personal data has disclosing words; the others stay where they are.
    told = marked.where(F.size("base") > 0).join(disclosing_terms(marked.select("id", whole, "base")), "id", "left")
    joined = told.unionByName(marked.where(F.size("base") == 0), allowMissingColumns=True).select("*", whole)
    word = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    added = F.when(F.col("terms").isNotNull(), spans_of(F.col("text"), word, len(PATTERNS), "term"))
    return joined.select("row", "id", "text", "base", F.coalesce(added, F.array().cast(f"array<{_SPAN}>")).alias("added"), "removed")


def sanitised(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by the name of its kind, such as ``[EMAIL]``.

    Disclosing words become ``[TERM]`` or vanish. Spans that overlap are replaced as one. Columns,
    their order and a null text stay as they are.
    """
    found = private_spans(docs, doc_id, text)
    spans = F.array_sort(F.concat("base", "added"))

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        gone = F.coalesce(F.array_contains("removed", F.lower(span["value"])), F.lit(False)) & (span["kind"] == "term")
        kept = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        tag = F.when(gone, F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        parts = F.when(fresh, F.array_append(done["parts"], F.concat(kept, tag))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text")))
    clean = F.when(F.size("base") + F.size("added") > 0, F.aggregate(spans, none, cut, rest)).otherwise(F.col("row")[text])
    return found.withColumn("clean", clean).select(*[F.col("clean").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = private_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    spans = _listed(F.array_sort(F.concat("base", "added"))).alias("spans")
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), spans)
