"""Find credentials in texts and tell live ones from copied examples.

Patterns find candidates; how a value is spread over the corpus decides what it is. A
value found with many owners is an example from documentation or a template. One that
few owners have is probably live if it is assigned to a password or the like, has the
form of an access key, or looks random.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import read_table, stored

#: Kind, pattern, group that holds the value, least length of the value.
BASE_KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Long random-looking strings of other formats; the corpus decides whether they count.
LOOSE_KIND = ("owned", r"[A-Za-z0-9_+/-]{24,}", 0, 24)
KINDS = [*BASE_KINDS, LOOSE_KIND]
#: A text without any of these has no assignment; saves the costlier pattern.
ASSIGN_WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
#: A value that more owners have is a widely copied example. A live one can have a few,
#: as texts are copied and repositories forked.
MAX_OWNERS = 4
#: The same for repositories, so that copies within one large owner count as well.
MAX_REPOSITORIES = 10
#: Parts of paths, slugs and names: words and numbers between separators, a number next
#: to a word, and capitalised words within a part.
WORD_LIKE = r"(?<![A-Za-z0-9])[0-9]*(?:[A-Z]*|[A-Z]?[a-z]*)[0-9]*(?![A-Za-z0-9])|[A-Z][a-z]{2,}|[_+/-]"
#: Kinds whose form alone shows a credential, however simple its value.
SURE_KINDS = ["assign", "access"]
#: Values from this length on are redacted also where they are part of a longer word.
LONG_VALUE = 16
REDACTED = "[redacted]"


def _may_hold(kind: str, pattern: str, text: Column) -> Column:
    if kind == "assign":
        lowered = F.lower(text)
        found = F.lit(False)
        for word in ASSIGN_WORDS:
            found = found | F.contains(lowered, F.lit(word))
        return found
    if kind == "access":
        return F.contains(text, F.lit("AKIA"))
    return text.rlike(pattern)


def _measured(place: int) -> Callable[[Column, Column], Column]:
    """Lengths of a match and of the text between it and the match before."""
    return lambda m, i: F.struct(
        F.lit(place).alias("place"),
        i.alias("i"),
        F.char_length(m["before"]).alias("gap"),
        F.char_length(m["match"]).alias("length"),
        m["value"].alias("value"),
    )


def candidate_spans(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Every match of every pattern, leftmost and not overlapping within a kind.

    Columns: ``doc_id``, ``owner``, ``repository``, ``kind``, ``place`` (order of the
    kind), ``start`` and ``end`` (code points, end exclusive) and ``value``. Matches
    with a short value are dropped after matching, so they still use up their text."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        docs["doc_id"], docs[owner].cast("string").alias("owner"), docs[repository].cast("string").alias("repository"), text.alias("text")
    )
    per_kind = []
    for place, (kind, pattern, group, _) in enumerate(KINDS):
        regex = F.lit(pattern)
        matches = F.arrays_zip(
            F.split("text", pattern, -1).alias("before"),
            F.regexp_extract_all("text", regex, F.lit(0)).alias("match"),
            F.regexp_extract_all("text", regex, F.lit(group)).alias("value"),
        )
        per_kind.append(F.when(_may_hold(kind, pattern, F.col("text")), F.transform(matches, _measured(place))))
    found = rows.select("doc_id", "owner", "repository", F.explode(F.array(*per_kind)).alias("of_kind"))
    found = found.select("doc_id", "owner", "repository", F.explode("of_kind").alias("m")).where("m.length is not null")
    line = Window.partitionBy("doc_id", "m.place").orderBy("m.i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(line)
    shortest = F.array(*[F.lit(k[3]) for k in KINDS])
    return (
        found.withColumn("end", end)
        .where(F.char_length("m.value") >= F.get(shortest, F.col("m.place")))
        .select(
            "doc_id",
            "owner",
            "repository",
            F.get(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("m.place")).alias("kind"),
            F.col("m.place").alias("place"),
            (F.col("end") - F.col("m.length")).alias("start"),
            "end",
            F.col("m.value").alias("value"),
        )
    )


def looks_random(value: Column, least: int = 10) -> Column:
    """Letters and digits mixed, with at least ``least`` different characters."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= least
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & varied


def ownership(spans: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """How far each value is spread: ``value_hash``, ``n_repositories``, ``n_owners``
    and ``live`` (held by at most ``max_owners`` owners and ``max_repositories``
    repositories, and random-looking unless some match is of a sure kind). Words and
    numbers in a loose match don't count as random.

    Copies within an owner and repository are merged before counting, so a value that
    fills the corpus costs one row per repository. A null owner counts as an owner."""
    value = F.col("value")
    # Eight, as some random parts look like words too.
    rest = looks_random(F.regexp_replace(value, WORD_LIKE, ""), 8)
    random = looks_random(value) & ((F.col("kind") != LOOSE_KIND[0]) | rest)
    named = spans.select(
        F.sha2("value", 256).alias("value_hash"),
        F.concat(F.lit("="), "owner").alias("owner"),
        "repository",
        (F.col("kind").isin(SURE_KINDS) | random).alias("likely"),
    ).fillna("", ["owner", "repository"])
    owners = named.groupBy("value_hash", "owner").agg(F.max("likely").alias("likely"))
    owners = owners.groupBy("value_hash").agg(F.count(F.lit(1)).alias("n_owners"), F.max("likely").alias("likely"))
    repositories = named.select("value_hash", "repository").distinct().groupBy("value_hash").agg(F.count(F.lit(1)).alias("n_repositories"))
    return owners.join(repositories, "value_hash").select(
        "value_hash",
        "n_repositories",
        "n_owners",
        (F.col("likely") & (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)).alias("live"),
    )


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = MAX_OWNERS) -> DataFrame:
    """All spans that count as secrets, one row per span.

    The spans of ``candidate_spans`` with ``n_repositories``, ``n_owners`` and ``live``.
    Matches of the firm patterns always count; loose ones only when they are live and
    overlap no firm match. Texts without a match, null and empty ones give no row."""
    spans = stored(candidate_spans(docs, owner, repository), "secret-spans")
    firm = spans.where(F.col("kind") != LOOSE_KIND[0])
    loose = spans.where(F.col("kind") == LOOSE_KIND[0]).alias("a")
    overlap = (F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end"))
    loose = loose.join(firm.alias("b"), overlap, "left_anti")
    kept = firm.unionByName(loose).withColumn("value_hash", F.sha2("value", 256))
    rated = kept.join(ownership(kept, max_owners), "value_hash")
    return rated.where((F.col("kind") != LOOSE_KIND[0]) | F.col("live"))


def _without(text: Column, value: Column) -> Column:
    """``text`` with ``value`` replaced; a short value only where it stands alone, as
    it may be a part of common words."""
    alone = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), value, F.lit(r"\E(?![A-Za-z0-9])"))
    return F.when(F.char_length(value) >= LONG_VALUE, F.replace(text, value, F.lit(REDACTED))).otherwise(
        F.regexp_replace(text, alone, F.lit(REDACTED))
    )


def redact_live(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every live value in ``text`` replaced; all rows and columns stay."""
    live = (
        scan_secrets(docs, owner, repository)
        .where("live")
        .groupBy(F.col("doc_id").alias("secret_doc"))
        .agg(F.array_sort(F.collect_set(F.struct((-F.char_length("value")).alias("order"), "value"))).alias("secret_values"))
    )
    # Longest first, so that no value is cut by another that it contains.
    clean = F.aggregate(live["secret_values"], docs["text"], lambda text, secret: _without(text, secret["value"]))
    joined = docs.join(live, docs["doc_id"] == live["secret_doc"], "left")
    text = F.when(live["secret_values"].isNull(), docs["text"]).otherwise(clean)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def _span_list(wanted: Column) -> Column:
    """kind:start:end by start, then kind in the order of ``KINDS``, comma-joined."""
    spans = F.array_sort(F.collect_list(F.when(wanted, F.struct("start", "place", "end", "kind"))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every document. A document's source is taken as
    the owner and the document itself as the repository."""
    docs = read_table(spark, data_dir, "documents")
    firm = F.col("kind") != LOOSE_KIND[0]
    found = (
        scan_secrets(docs)
        .groupBy(F.col("doc_id").alias("secret_doc"))
        .agg(
            *[F.count_if(F.col("kind") == k[0]).alias(f"n_{k[0]}") for k in BASE_KINDS],
            _span_list(firm).alias("firm"),
            _span_list(F.lit(True)).alias("spans"),
        )
    )
    return docs.join(found, docs["doc_id"] == found["secret_doc"], "left").select(
        docs["doc_id"],
        *[F.coalesce(f"n_{k[0]}", F.lit(0)).cast("long").alias(f"n_{k[0]}") for k in BASE_KINDS],
        F.sha2(F.coalesce("firm", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
