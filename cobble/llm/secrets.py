"""Secrets in texts, told apart from widely copied examples by how many owners hold them.

Every text is searched for credentials with the patterns below.  A credential's
value is then looked up across the whole corpus: a value held by many owners, or in
many repositories of one, is an example that people copy (documentation,
tutorials); one that an owner has in a few places looks live.  Every credential found is reported and marked live or copied.

Matches are leftmost and non-overlapping within a kind.  Positions count code
points from 0, end exclusive.  A null text is an empty one and has no spans;
rows with a null or repeated id are kept as they are, one result row each.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import saved
from ..tables import read_table


class Kind(NamedTuple):
    name: str
    pattern: str
    value_group: int  # the group that holds the credential itself
    min_length: int  # of the credential; shorter matches are dropped
    issued: bool = False  # printed by a service; counted by ownership only


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
    # Tokens with the prefixes that code hosts, chat services and payment services print on them, and signed web tokens.
    Kind("issued", r"gh[opsu]_[A-Za-z0-9]{36,}|xox[abp]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}"
                   r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 16, True),
)
#: A value held by more owners, or in more repositories, than this is a copied example.
MAX_LIVE_OWNERS, MAX_LIVE_REPOSITORIES = 2, 20


def kind_spans(text: Column, order: int, kind: Kind) -> Column:
    """Array of (start, kind_order, kind, end, digest) of one kind's matches in ``text``.

    ``split`` gives the gaps between the matches, so lengths of gaps and
    matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value_group))
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    none = F.expr("CAST(array() AS array<struct<start: bigint, kind_order: int, kind: string, end: bigint, digest: string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), F.sha2(part["value"], 256).alias("digest"))
        kept = F.length(part["value"]) >= kind.min_length
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(kept, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), spans).otherwise(none)


def secret_spans(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` without the text, with ``spans``: every candidate's position, kind and value digest."""
    body = F.coalesce(F.col(text), F.lit(""))
    arrays = [kind_spans(body, i, kind) for i, kind in enumerate(kinds)]
    return docs.withColumn("spans", F.array_sort(F.concat(*arrays))).drop(text)


def ownership(candidates: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per credential digest, the number of owners and of repositories (each of one owner) that hold it.

    Repeats within a repository go before the shuffle, and a much copied value
    is first counted per owner, so that no task holds all its rows.
    """
    return (candidates.select("digest", F.col(owner).alias("_owner"), F.col(repository).alias("_repository")).distinct()
            .groupBy("digest", "_owner").agg(F.count("*").alias("repositories"))
            .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 kinds: tuple[Kind, ...] = KINDS, max_live_owners: int = MAX_LIVE_OWNERS,
                 max_live_repositories: int = MAX_LIVE_REPOSITORIES) -> DataFrame:
    """One row per document: id and ``spans`` (start, kind_order, kind, end, digest, owners, repositories, live).

    A document is taken as the repository; ``owner`` names the column of its owner.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("doc_id"),
                       F.col(owner).alias("owner"), F.col(text).alias("text"))
    found = saved(secret_spans(rows, "text", kinds), "secret-spans")
    each = found.where(F.size("spans") > 0).select("_row", "doc_id", "owner", F.inline("spans"))
    # Written first, so that the join can split a value that very many documents hold.
    held = saved(ownership(each, "doc_id", "owner"), "secret-owners")
    live = (F.col("owners") <= max_live_owners) & (F.col("repositories") <= max_live_repositories)
    counted = each.join(held, "digest").withColumn("live", live)
    span = F.struct("start", "kind_order", "kind", "end", "digest", "owners", "repositories", "live")
    with_spans = counted.groupBy("_row").agg(F.first("doc_id").alias("doc_id"),
                                             F.array_sort(F.collect_list(span)).alias("spans")).drop("_row")
    without = found.where(F.size("spans") == 0).select("doc_id", F.lit(None).cast(with_spans.schema["spans"].dataType).alias("spans"))
    return with_spans.unionByName(without).withColumn("spans", F.coalesce("spans", F.array()))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, a digest of those not issued by a service, live and copied ones."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    plain = [kind.name for kind in KINDS if not kind.issued]

    def count(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(name: str) -> Column:
        return count(lambda s: s["kind"] == name).alias(f"n_{name}")

    return found.select(
        "doc_id", *[of_kind(name) for name in plain],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))
