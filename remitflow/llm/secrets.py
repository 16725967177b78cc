"""Secrets in texts: assignments, access keys and hex keys, and credentials in several parts.

Some parts of a credential are weak evidence on their own: an account name, a long
mixed token, an address. They are reported only when complementary parts stand
within ``SCOPE`` characters of each other: an account with a secret, a mixed token
with an account, an address with a secret that also has its account.

Everything is built from Spark's own functions. A regular expression gives the
matches of a text, splitting by it gives what lies between them, and running sums of
both lengths give the places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from remitflow.session import reliable_checkpoint

#: Most characters between two parts of one credential.
SCOPE = 200


@dataclass(frozen=True)
class Kind:
    """What to look for: matches of ``pattern`` whose ``group`` has ``least`` characters and every class in ``mixed``."""

    name: str
    pattern: str
    least: int
    group: int = 0
    mixed: tuple[str, ...] = ()


#: Strong kinds are reported wherever they stand.
STRONG = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, group=2),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 20),
    Kind("hex", r"[0-9a-f]{24,}", 24),
)
#: Weak kinds are reported as parts of a credential only.
WEAK = (
    Kind("account", r"""(?i)\b(?:user(?:name|_?id)?|login|account|client_?id|(?:access_?)?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 3, group=1),
    Kind("mixed", r"[A-Za-z0-9+/_-]{20,}", 20, mixed=("[0-9]", "[a-z]", "[A-Z]")),
    Kind("address", r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""", 8),
)
KINDS = STRONG + WEAK
ACCOUNTS = ("access", "account")
SECRETS = ("assign", "hex", "mixed")

NO_MATCHES = "array<struct<kind:int,before:int,size:int,good:boolean>>"
NO_SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string>>"


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of a kind: the characters since the one before, its own, and whether it counts."""
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole
    rows = F.arrays_zip(between, whole, value).cast("array<struct<before:int,whole:string,value:string>>")

    def match(x: Column) -> Column:
        good = F.length(x["value"]) >= kind.least
        for characters in kind.mixed:
            good = good & x["value"].rlike(characters)
        return F.struct(F.lit(number).alias("kind"), x["before"].alias("before"), F.length(x["whole"]).alias("size"), good.alias("good"))

    found = F.transform(F.filter(rows, lambda x: x["whole"].isNotNull()), match)
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(NO_MATCHES))


def _placed(texts: DataFrame) -> DataFrame:
    """One row per match that counts: row, kind, start and end (exclusive) in characters."""
    matches = texts.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("at", "m")).select("row", "at", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum((F.col("before") + F.col("size")).cast("long")).over(so_far)
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return (
        matches.withColumn("end", end)
        .where("good")
        .select("row", (F.col("end") - F.col("size")).alias("start"), F.col("kind").alias("order"), "end", names[F.col("kind")].alias("kind"))
    )


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that stand with their complements.

    An interval join: secrets, widened by ``SCOPE``, and the other parts are dealt to
    cells of ``SCOPE`` characters and meet there. Parts of a kind don't overlap and
    have a least length, so a cell holds few of them whatever the text.
    """

    def cells(rows: DataFrame, low: Column, high: Column) -> DataFrame:
        first = F.floor(low / SCOPE)
        return rows.withColumn("first", first).withColumn("cell", F.explode(F.sequence(first, F.floor(high / SCOPE))))

    span = F.struct("start", "order", "end", "kind")
    secrets = parts.where(F.col("kind").isin(*SECRETS)).select("row", span.alias("secret"))
    others = parts.where(~F.col("kind").isin(*SECRETS)).select("row", span.alias("other"))
    secrets = cells(secrets, F.col("secret.start") - SCOPE, F.col("secret.end") + SCOPE)
    others = cells(others, F.col("other.start"), F.col("other.end")).withColumnRenamed("first", "other_first")
    near = (F.col("other.start") <= F.col("secret.end") + SCOPE) & (F.col("other.end") >= F.col("secret.start") - SCOPE)
    once = F.col("cell") == F.greatest("first", "other_first")
    pairs = secrets.join(others, ["row", "cell"]).where(near & once)
    owned = F.max(F.col("other.kind").isin(*ACCOUNTS)).over(Window.partitionBy("row", "secret"))
    pairs = pairs.withColumn("owned", owned).where("owned")
    found = pairs.select("row", F.explode(F.array("secret", "other")).alias("span"))
    return found.where(F.col("span.kind").isin(*(kind.name for kind in WEAK))).distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and spans, an array of (start, order, end, kind) by start and order of kinds.

    Places count characters, the end is exclusive. Null and empty texts have no spans.
    Every row has a result of its own, also repeated ones and those without an id;
    columns other than doc_id and text have no part in it.
    """
    matches = F.concat(*(_matches(F.col("text"), number, kind) for number, kind in enumerate(KINDS)))
    texts = docs.select("doc_id", F.coalesce(matches, F.array().cast(NO_MATCHES)).alias("matches"))
    texts = reliable_checkpoint(texts.withColumn("row", F.monotonically_increasing_id()))
    parts = _placed(texts)
    strong = parts.where(F.col("kind").isin(*(kind.name for kind in STRONG)))
    spans = strong.select("row", F.struct("start", "order", "end", "kind").alias("span")).unionByName(_linked(parts))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return texts.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(NO_SPANS)).alias("spans")
    )
