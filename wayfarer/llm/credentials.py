"""Secrets in texts, told apart from examples by who else has them.

A credential pasted into many unrelated repositories is a documentation
example; one that few repositories of a single owner have looks live.  Candidates are
hashed, the hashes are counted over the whole corpus by distinct repositories
and owners, and the verdict goes back to each place the candidate was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.spans import with_matches
from wayfarer.llm.tables import stored

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?+"
          r"([A-Za-z0-9+/_.=-]++)")
# A shorter run of hexadecimal digits or capitals can be skipped whole: no
# longer match begins inside it.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}+", "hex": r"[0-9a-f]{16,}+"}
ASSIGNED_LENGTH = 12

# A candidate that this many different owners or repositories have is a copied
# example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20


def _candidates(texts: DataFrame) -> DataFrame:
    found = with_matches(texts, "text", PATTERNS)

    def of(order: int, kind: str, secret) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), F.sha2(secret(s), 256).alias("secret"), F.length(secret(s)).alias("n")))

    assigned = F.filter(of(0, "assign", lambda s: F.regexp_extract(s["value"], ASSIGN, 1)),
                        lambda s: s["n"] >= ASSIGNED_LENGTH)
    whole = [of(i + 1, kind, lambda s: s["value"]) for i, kind in enumerate(("access", "hex"))]
    return found.select("doc_id", "repository", "owner",
                        F.sort_array(F.concat(assigned, *whole)).alias("found"))


def find_credentials(docs: DataFrame, repository: str | Column, owner: str | Column,
                     id_col: str = "doc_id", text_col: str = "text",
                     example_owners: int = EXAMPLE_OWNERS,
                     example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """``(doc_id, spans)``: every candidate with how widely it is spread.

    ``spans`` holds ``(start, order, end, kind, repositories, owners, live)`` by
    position; ``live`` is true below ``example_owners`` distinct owners and
    ``example_repositories`` distinct repositories.  A null or empty text has no spans, and a null repository or owner counts as
    one of its own.  Ids should be unique; rows that repeat an id are returned
    as one with the spans of all.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        (F.col(repository) if isinstance(repository, str) else repository).alias("repository"),
                        (F.col(owner) if isinstance(owner, str) else owner).alias("owner"))
    found = stored(_candidates(texts), "credentials")
    each = found.select("doc_id", "repository", "owner", F.explode("found").alias("s"))

    def spread(column: str, name: str) -> DataFrame:
        """Distinct values of ``column`` by secret; duplicates go before the count."""
        return (each.select("s.secret", column).distinct().groupBy("secret").agg(F.count(F.lit(1)).alias(name)))

    known = spread("repository", "repositories").join(spread("owner", "owners"), "secret")
    judged = (each.withColumn("secret", F.col("s.secret")).join(known, "secret")
              .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
                  "s.start", "s.order", "s.end", "s.kind", "repositories", "owners",
                  ((F.col("owners") < example_owners)
                   & (F.col("repositories") < example_repositories)).alias("live")))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return (found.select("doc_id").distinct().join(judged, "doc_id", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))
