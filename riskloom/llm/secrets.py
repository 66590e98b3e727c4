"""Secrets in texts: strong ones by their form, weak ones by the parts of a credential beside them.

An access key or a labelled token is a finding by itself. A short password, an
unlabelled random-looking key, a user name or a service address is not: each is
common in harmless text. They become findings when complementary parts lie in one
scope, a secret with whom or what it opens. The regular expressions run once over
every text; linking the parts is an interval join, done as a sweep over the sorted
parts of a document, so that it never pairs all parts with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch


@dataclass(frozen=True)
class Form:
    """How one kind of span looks.

    A match is strong if its group ``group`` has ``least`` characters or more, and a weak
    candidate from ``weak_least`` on. ``hint`` is a cheaper pattern that every text with a
    match has.
    """

    kind: str
    pattern: str
    role: str
    least: int | None = None
    weak_least: int | None = None
    weak_kind: str | None = None
    group: int = 0
    hint: str | None = None


# In this order spans with the same start are listed.
FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", least=8, weak_least=4, weak_kind="short", group=2, hint="(?i)passw|secret|token|api_?key"),
    Form("access", r"AKIA[A-Z0-9]+", "companion", least=16, hint="AKIA"),
    Form("hex", r"[0-9a-f]{32,}", "secret", least=32),
    Form("key", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}={0,2}",
         "secret", weak_least=24),
    Form("login", r"""(?<![A-Za-z])(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+_.@-]{3,}""",
         "companion", weak_least=3, hint="(?i)user|login|account|client"),
    Form("endpoint", r"""[a-z][a-z0-9+.-]{1,30}://[^\s"'<>]+""", "companion", weak_least=1, hint="://"),
)
MATCHES = "array<struct<form:string,kind:string,role:string,strong:boolean,nth:int,gap:int,length:int>>"
STRONG = [f.kind for f in FORMS if f.least]
KINDS = [*(f.kind for f in FORMS), *(f.weak_kind for f in FORMS if f.weak_kind)]


def _matches(text: Column, form: Form) -> Column:
    """The matches of one form as (form, kind, role, strong, nth, gap, length); ``gap`` counts the characters since the one before."""
    gaps = F.transform(F.split(text, form.pattern, -1), F.char_length)  # one more than there are matches
    pairs = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def one(pair: Column, i: Column) -> Column:
        match = pair["match"]
        size = F.char_length(F.regexp_extract(match, form.pattern, form.group) if form.group else match)
        strong = size >= form.least if form.least else F.lit(False)
        weak = size >= form.weak_least if form.weak_least else F.lit(False)
        kind = F.when(strong, F.lit(form.kind)).when(weak, F.lit(form.weak_kind or form.kind))
        return F.struct(F.lit(form.kind).alias("form"), kind.alias("kind"), F.lit(form.role).alias("role"), strong.alias("strong"),
                        i.alias("nth"), pair["gap"].alias("gap"), F.char_length(match).alias("length"))

    found = F.transform(F.filter(pairs, lambda p: p["match"].isNotNull()), one)
    return F.when(text.rlike(form.hint or form.pattern), found).otherwise(F.array().cast(MATCHES))


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones with a part of the other role at most ``reach`` characters away.

    Parts are swept in order of their start. The furthest end among the parts behind and
    the nearest start among those ahead tell whether any part of the other role is in reach.
    """
    order = [F.col("start"), F.col("rank"), F.col("end")]
    behind = Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("row").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)

    def other(role: str, value: str) -> Column:
        return F.when(F.col("role") == role, F.col(value))

    seen = parts.select(
        "*", *[F.max(other(r, "end")).over(behind).alias(f"{r}_end") for r in ("secret", "companion")],
        *[F.min(other(r, "start")).over(ahead).alias(f"{r}_start") for r in ("secret", "companion")],
        F.max(F.when(F.col("strong"), F.col("end"))).over(behind).alias("strong_end"),
        F.min(F.when(F.col("strong"), F.col("start"))).over(ahead).alias("strong_start"))

    def near(role: str) -> Column:
        return F.coalesce(F.col(f"{role}_end") >= F.col("start") - reach, F.lit(False)) | F.coalesce(
            F.col(f"{role}_start") <= F.col("end") + reach, F.lit(False))

    apart = F.coalesce(F.col("strong_end") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("strong_start") >= F.col("end"), F.lit(True))
    complement = F.when(F.col("role") == "secret", near("companion")).otherwise(near("secret"))
    return seen.where(F.col("strong") | (complement & apart)).select("row", "doc_id", "kind", "rank", "start", "end", "strong")


def _scan(docs: DataFrame) -> DataFrame:
    """(row, doc_id, matches): the matches of all forms in each document, written so that the texts are read once."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = narrow.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*[_matches(F.col("text"), f) for f in FORMS]).alias("matches"))
    return Scratch(docs.sparkSession, "secrets").keep(found, "matches")


def _spans(scanned: DataFrame, reach: int) -> DataFrame:
    each = scanned.select("row", "doc_id", F.inline("matches"))
    until = Window.partitionBy("row", "form").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum((F.col("gap") + F.col("length")).cast("long")).over(until)).where("kind IS NOT NULL")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return _linked(placed.select("row", "doc_id", "kind", "role", "strong", rank.alias("rank"), (F.col("end") - F.col("length")).alias("start"), "end"), reach)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """The secrets in each text: (doc_id, kind, start, end, strong), places in code points, ``end`` exclusive.

    Strong kinds are ``assign`` (a labelled secret of 8 characters or more), ``access``
    (an access key id) and ``hex`` (32 hex digits or more); matches of one kind never
    overlap. Weak kinds are ``short`` (a labelled secret of 4 to 7 characters), ``key``
    (an unlabelled key of mixed characters), ``login`` and ``endpoint``: secrets are
    reported with a login, an access key or an endpoint at most ``reach`` characters away,
    these with a secret in reach, and none that overlaps a strong span. Null and empty
    texts have no spans, repeated rows each have their own, and other columns are ignored.
    A text may be as long as a row can be; only its matches are shuffled.
    """
    return _spans(_scan(docs), reach).drop("row", "rank")


def secret_report(docs: DataFrame, reach: int = 200) -> DataFrame:
    """One row per document: how many strong spans of each kind it has, their digest, and all spans.

    Spans are written ``kind:start:end``, ordered by start and kind, and joined by
    commas; ``base_sha256`` is the SHA-256 of the strong ones in this form. A document without
    spans has zeros, the digest of an empty text and an empty list. See ``find_secrets``
    for the kinds and for odd rows.
    """
    scanned = _scan(docs)
    listed = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "strong")))  # the spans of one document
    found = _spans(scanned, reach).groupBy("row").agg(listed.alias("spans"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,rank:long,end:long,kind:string,strong:boolean>>"))
    all_rows = scanned.select("row", "doc_id").join(found, "row", "left").withColumn("spans", spans)
    strong = F.filter("spans", lambda s: s["strong"])
    kinds = F.transform(strong, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in STRONG]
    return all_rows.select("doc_id", *counts, F.sha2(text(strong), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
