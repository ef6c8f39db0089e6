"""Personal data in texts, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers:
the protected entities.  Removing them is not enough where a nearby word
occurs almost only together with one of them.  Corpus co-occurrence measures
that: a word's disclosure is its pointwise mutual information with the entity
as a share of the entity's own information content, and words above a
threshold are generalised or removed (after Sanchez and Batet, "C-sanitized",
2016).

Everything runs as DataFrame expressions.  A word counts wherever it stands in
a document, since a name in the greeting tells as much as one in the signature.
Each distinct text counts once: in copies of one text every word goes along with
every entity, which says nothing about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.exact_dedup import text_digest
from wayfarer.llm.spans import with_matches
from wayfarer.llm.tables import stored

# Leftmost matches of these are checked further below.  Possessive quantifiers
# and the look-behinds keep long runs linear: a match can begin only where a
# run begins or the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A card is a whole run of digits with single separators; runs of another
    # length can be skipped, since matches in different runs never overlap.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

WORD = r"\p{L}++"        # words that can disclose; names may be short
MIN_TOGETHER = 2       # distinct texts that hold a word and an entity, below which nothing is estimated
GENERALISE_AT = 0.75   # shares of an entity's information that a word may not reveal
REMOVE_AT = 0.9

PLACEHOLDER = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]",
               "general": "[WORD]", "removed": ""}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _entities(texts: DataFrame) -> DataFrame:
    """``(doc_id, digest, entities, rest)``: each text's checked entities.

    ``rest`` is the text with blanks in their place, null if there are none.
    """
    found = with_matches(texts, "text", PATTERNS)
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": lambda s: F.call_function("luhn_check", _digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }

    def checked(kind: str) -> Column:
        return F.transform(F.filter(F.col(kind), valid[kind]), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.xxhash64(F.lit(kind), F.lower(s["value"])).alias("entity")))

    rest = F.aggregate("entities", F.col("text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1))
    return (found.select("doc_id", "text", F.concat(*[checked(kind) for kind in PATTERNS]).alias("entities"))
            .select("doc_id", text_digest(F.col("text")).alias("digest"), "entities",
                    F.when(F.size("entities") > 0, rest).alias("rest")))


def _distinct_words(text: Column) -> Column:
    # Words are lowered one by one: lowering a whole text can split some.
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lower))


def disclosing_words(texts: DataFrame, entities: DataFrame, holding: DataFrame) -> DataFrame:
    """``(digest, word, disclosure)`` of words at or above ``GENERALISE_AT``.

    ``holding`` has the distinct texts with entities.  With ``n`` distinct
    texts in all, disclosure is
    ``log(n * n(w, e) / (n(w) * n(e))) / log(n / n(e))``: 1 for a word that
    never occurs without the entity, 0 for an unrelated one.  Of several
    entities in a text the one that a word discloses most counts.
    """
    n = entities.select("digest").distinct().count()
    held = holding.select("digest", F.explode("entities.entity").alias("entity")).distinct()
    # Entities that stand in the same texts, like the addresses of one list,
    # have the same disclosing words and are counted as one.
    together = (held.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("digest")).alias("low"),
        F.bit_xor(F.xxhash64("digest", F.lit(1))).alias("high")).where(F.col("n_entity") >= MIN_TOGETHER))
    same = ["n_entity", "low", "high"]
    holders = stored(held.join(together, "entity").select("digest", *same).distinct(), "entity-texts")
    pairs = (holding.select("digest", "rest").join(holders, "digest")
             .select(*same, F.explode(_distinct_words(F.col("rest"))).alias("word"))
             .groupBy(*same, "word").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= MIN_TOGETHER))
    # One document of each text without entities; only its id meets the texts.
    single = entities.where(F.col("rest").isNull()).groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
    others = texts.join(single.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select("text")
    word_texts = (others.unionByName(holding.select(F.col("rest").alias("text")))
                  .select(F.explode(_distinct_words(F.col("text"))).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    information = F.log(F.lit(n) / F.col("n_entity"))
    mutual = F.log(F.lit(n) * F.col("n_both") / (F.col("n_word") * F.col("n_entity")))
    told = (pairs.join(word_texts, "word")
            .select(*same, "word", F.when(information > 0, mutual / information).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE_AT))
    return told.join(holders, same).groupBy("digest", "word").agg(F.max("disclosure").alias("disclosure"))


def _word_places(holding: DataFrame) -> DataFrame:
    """``(digest, word, start, end)`` of every word outside the entities."""
    rest = F.col("rest")
    steps = F.zip_with(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), F.split(rest, WORD, -1),
                       lambda word, gap: F.struct(word.alias("word"), F.length(gap).alias("gap")))
    so_far = Window.partitionBy("digest").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (holding.select("digest", F.posexplode(steps).alias("pos", "step")).where(F.col("step.word").isNotNull())
            .withColumn("end", F.sum(F.col("step.gap") + F.length("step.word")).over(so_far).cast("int"))
            .select("digest", F.lower("step.word").alias("word"),
                    (F.col("end") - F.length("step.word")).alias("start"), "end"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_sha256, spans, disclosing)`` for every document.

    ``spans`` holds ``(kind, start, end)`` of the entities, by kind (e-mail,
    IP, card, phone) and then position; ``disclosing`` holds every occurrence
    of the words to generalise (kind ``general``) or remove (``removed``), in
    that order and then by position.  Ends are exclusive and positions count code points.  A null or
    empty text has no spans.  Spans depend on the text alone, so rows that repeat
    an id each have their own.  Near copies count as different texts, so a corpus
    should be rid of them first.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    entities = stored(_entities(texts), "personal-data")
    holding = stored(entities.where(F.col("rest").isNotNull()).select("digest", "entities", "rest")
                     .dropDuplicates(["digest"]), "texts-with-entities")
    told = stored(disclosing_words(texts, entities, holding), "disclosing-words")
    kind = F.when(F.col("disclosure") >= REMOVE_AT, "removed").otherwise("general")
    flagged = (_word_places(holding.join(told.select("digest").distinct(), "digest", "left_semi"))
               .join(told, ["digest", "word"])
               .groupBy("digest").agg(F.sort_array(F.collect_list(
                   F.struct(kind.alias("kind"), "start", "end"))).alias("disclosing")))
    own = F.transform("entities", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                     s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    # Texts without entities, the most by far, have no disclosing words either and stay where they are.
    found = entities.where(F.col("rest").isNotNull()).join(flagged, "digest", "left").select(
        "doc_id", "digest", "entities", "disclosing")
    clean = entities.where(F.col("rest").isNull()).select("doc_id", "digest", "entities", none.alias("disclosing"))
    return found.unionByName(clean).select("doc_id", F.col("digest").alias("text_sha256"), own.alias("spans"),
                                           F.coalesce("disclosing", none).alias("disclosing"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """``text`` with each ``(kind, start, end)`` replaced by its kind's placeholder.

    Where spans overlap, the earlier and longer one wins.
    """
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .otherwise(b["end"] - a["end"]))
    label = F.create_map(*[F.lit(x) for pair in PLACEHOLDER.items() for x in pair])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(acc: Column, s: Column) -> Column:
        piece = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), label[s["kind"]])
        fits = s["start"] >= acc["at"]
        return F.struct(F.when(fits, s["end"]).otherwise(acc["at"]).alias("at"),
                        F.when(fits, piece).otherwise(acc["out"]).alias("out"))

    return F.aggregate(ordered, start, put, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words taken out of the text.

    A null text stays null.  Spans go back to every row of their text, so ids
    may repeat or be null.
    """
    found = (find_personal_data(docs, id_col, text_col)
             .select(F.col("text_sha256").alias("__digest"), F.concat("spans", "disclosing").alias("__spans"))
             .where(F.size("__spans") > 0).dropDuplicates(["__digest"]))
    text = F.when(F.size("__spans") > 0, sanitised_text(F.col(text_col), F.col("__spans"))).otherwise(F.col(text_col))
    return (docs.withColumn("__digest", text_digest(F.col(text_col))).join(found, "__digest", "left")
            .withColumn(text_col, text).select(docs.columns))
