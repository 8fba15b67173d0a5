"""Finding and sanitising personal data, and terms that give it away.

Addresses, card and phone numbers are found by patterns.  Removing them is not
enough where the words around still tell whose they were.  As in C-sanitisation,
the corpus says how much of an entity's information content a term discloses:
their pointwise mutual information, as a share of the entity's own information.
Terms over one threshold are generalised, over a higher one removed.

Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import located, row_key, stored
from starmart.sources.tables import read_table

_MAILBOX = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Patterns by kind, in order.  Possessive parts keep matching linear on long runs; a match
#: begins where a run does, or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: Characters on either side of an entity whose words may give it away.
WINDOW = 80
#: A word with a character on either side, so that no word cut by the window's end counts.
WORD = r"(?<=[^\p{L}\p{M}])\p{L}[\p{L}\p{M}]*+(?=[^\p{L}\p{M}])"
#: A word written as a name: with a capital, though no sentence begins there.
NAME = r"(?<=[\p{L}\p{M}\p{N},;:(<\[\"'-] ?)\p{Lu}[\p{L}\p{M}]*+(?=[^\p{L}\p{M}])"
#: Share of an entity's information that a term may disclose before it is generalised, or removed.
GENERALISE, REMOVE = 0.8, 0.95


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _of_kind(text: Column, kind: str) -> Column:
    matches = F.filter(located(text, PATTERNS[kind], around=WINDOW + 1), lambda x: _valid(kind, x["value"]))
    return F.transform(
        matches, lambda x: F.struct(F.lit(kind).alias("kind"), *[x[c].alias(c) for c in ("start", "end", "value", "before", "after")])
    )


def find_entities(text: Column) -> Column:
    """Personal data in a text: array of kind, start, end (code points), value, before, after."""
    digits = text.rlike("[0-9][. -]?[0-9]")
    may = {"email": F.contains(text, F.lit("@")), "ip": digits, "card": digits, "phone": F.contains(text, F.lit("+"))}
    return F.flatten(F.array_compact(F.array(*[F.when(may[kind], _of_kind(text, kind)) for kind in PATTERNS])))


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that disclose an entity, wherever they stand in the texts that hold it.

    ``found`` has row_key, text and entities (as ``find_entities`` gives them);
    ``texts`` has text, the whole corpus.  How much a term discloses of an entity
    follows from how often it stands near it.  It counts if it does so in two
    different surroundings (copies of one passage tell nothing new).  In a single
    one any rare word would seem to disclose the entity, so only those written as
    names count there.  Returns row_key, start, end, disclosed for each occurrence
    outside of entities.
    """
    entities = found.select("row_key", F.explode("entities").alias("entity"))
    # A side that the window does not cut ends where the text does: a space stands for the character beyond.
    before, after = F.col("entity.before"), F.col("entity.after")
    sides = F.array(
        F.when(F.length(before) <= WINDOW, F.concat(F.lit(" "), before)).otherwise(before),
        F.when(F.length(after) <= WINDOW, F.concat(after, F.lit(" "))).otherwise(after),
    )
    near = entities.select("row_key", F.col("entity.value").alias("entity"), F.xxhash64(before, after).alias("place"), F.explode(sides).alias("side"))
    near = near.withColumn("names", F.regexp_extract_all("side", F.lit(NAME), F.lit(0)))
    near = near.withColumn("word", F.explode(F.regexp_extract_all("side", F.lit(WORD), F.lit(0)))).select(
        "row_key", "entity", "place", F.lower("word").alias("term"), F.array_contains("names", F.col("word")).alias("named")
    )
    near = stored(near, "terms-near-entities")
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("term")).filter("term <> ''")
    counts = stored(words.groupBy("term").agg(F.count("*").alias("n_term")), "term-counts")
    total = counts.agg(F.coalesce(F.sum("n_term"), F.lit(0)).cast("double")).first()[0]
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.min("place").alias("a"), F.max("place").alias("b"), F.min("named").alias("named"))
    around = near.groupBy("entity").agg(F.count("*").alias("n_entity"))
    share = 1 + F.ln(F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))) / F.ln((F.lit(total) + 1) / F.col("n_entity"))
    telling = pairs.filter("a <> b or named").join(around, "entity").join(counts, "term").select("entity", "term", share.alias("disclosed"))
    telling = telling.filter(F.col("disclosed") >= GENERALISE)
    holders = entities.select("row_key", F.col("entity.value").alias("entity")).distinct()
    told = holders.join(telling, "entity").groupBy("row_key", "term").agg(F.max("disclosed").alias("disclosed"))
    told = told.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosed"))).alias("told"))
    # Terms are letters and marks only, so they need no quoting.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), F.array_join(F.map_keys("told"), "|"), F.lit(r")(?![\p{L}\p{M}])"))
    places = found.join(told, "row_key").withColumn("pattern", pattern)
    places = places.select("row_key", "told", "entities", F.explode(located(F.col("text"), F.col("pattern"))).alias("at"))
    inside = F.exists("entities", lambda e: (e["start"] < F.col("at.end")) & (F.col("at.start") < e["end"]))
    disclosed = F.coalesce(F.col("told")[F.lower("at.value")], F.array_max(F.map_values("told")))
    return places.filter(~inside).select("row_key", "at.start", "at.end", disclosed.alias("disclosed"))


def personal_data(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Spans of personal data and of disclosing terms, one row per row of ``documents``.

    Returns doc_id, row_key (made of key and text) and spans: array of start,
    place of the kind in ``KINDS``, end and disclosed (1 for personal data), in
    that order.  Null texts are empty; repeated rows have the same spans.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = rows.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), find_entities(F.col("text")).alias("entities"), "text")
    found = stored(found.withColumn("text", F.when(F.size("entities") > 0, F.col("text"))), "entities")
    holding = found.filter(F.size("entities") > 0).select("row_key", "text", "entities")
    terms = disclosing_terms(holding, rows).groupBy("row_key", "start", "end").agg(F.max("disclosed").alias("disclosed"))
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "disclosed")
    terms = terms.groupBy("row_key").agg(F.collect_list(span).alias("terms"))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    base = F.transform(
        "entities", lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("kind"), x["end"].alias("end"), F.lit(1.0).alias("disclosed"))
    )
    spans = F.array_sort(F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, "terms")))
    return found.join(terms, "row_key", "left").select("doc_id", "row_key", spans.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """Replace personal data by its kind and disclosing terms by a general word, or remove them.

    Where spans overlap, the first one counts and hides the others' remainder.
    """
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(done: Column, x: Column) -> Column:
        new = F.when((x["kind"] == KINDS.index("term")) & (x["disclosed"] >= REMOVE), F.lit("")).otherwise(names[x["kind"]])
        piece = F.when(
            x["start"] >= done["at"], F.concat(F.substr(text, done["at"] + 1, x["start"] - done["at"]), new)
        ).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    changed = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)),
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def sanitised_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and disclosing terms replaced in ``text``; n_chars follows."""
    spans = personal_data(documents).filter(F.size("spans") > 0).dropDuplicates(["row_key"]).select("row_key", "spans")
    keyed = documents.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.coalesce("text", F.lit(""))).alias("row_key"))
    joined = keyed.join(spans, "row_key", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(sanitise(F.col("row.text"), F.col("spans")))
    out = joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else out


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts by kind, all spans, and a digest of the personal data's spans for all ``documents``."""
    found = personal_data(read_table(spark, source_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda x: x["kind"] < KINDS.index("term"))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(KINDS.index("term")).alias("n_terms"),
    )
