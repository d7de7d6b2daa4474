"""Personal data and credentials in texts.

Patterns find candidates. E-mail and IP addresses, card and phone numbers that pass their checks are
always reported. Three labelers vote on every candidate: its form, word lists, and the text before
it. Expectation-maximisation estimates from all votes how reliable each labeler is, and a logistic
regression learns from the resulting probabilities to judge candidates by their own features. What it
accepts is reported besides, such as credentials. The main path is built-in functions throughout; the
fits read tables of patterns with their counts, whose size does not depend on the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.quality import fit
from caseflow.llm.shared import table, written

#: Words before a value that name a credential.
KEY_NAMES = "token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|bearer|credential"
#: Such a word and the sign that gives it a value, with at most nine blanks on either side.
GIVEN = rf"(?i:{KEY_NAMES})[\"']?\s{{0,9}}[:=]{{1,2}}"
#: Each starts a match only where a run of its characters starts, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # What a named credential is set to, of any length; else only long runs with digits.
    "secret": rf"(?<=[:=]\s{{0,9}}[\"']?)(?<={GIVEN}\s{{0,9}}[\"']?)(?![:=]|{GIVEN})[^\s\"']*[^\s\"'.,;:!?)\]}}>]"
              rf"|(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?![A-Za-z0-9_+/=-]*?{GIVEN})[A-Za-z0-9_+/=-]{{20,}}+",
    # A well-formed phone number that runs into further digits, with which it fails as a phone number.
    "number": r"\+[0-9]{1,3}[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}[ -]?[0-9]{4}(?![0-9])",
}
KINDS = list(PATTERNS)
#: Kinds that only the classifier reports.
ADDED = ("secret", "number")
#: Words before a value that announce a way to reach a person, and such that announce something else.
CONTACT_WORDS = "phone|tel|call|mobile|fax|mail|contact|card|visa|login|address"
OTHER_WORDS = "version|release|isbn|issn|doi|figure|section|article|commit|revision|checksum|sha1|md5"
#: Forms of access keys that services publish, so that scanners find them wherever they stand.
KNOWN_KEYS = "^((AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|AIza[0-9A-Za-z_-]{35}|xox[abprs]-[0-9A-Za-z-]{10,})$"
#: How far the labelers' reliabilities are held near the first belief. Most candidates are addresses that
#: every labeler accepts or abstains on, so their votes alone say little about matches that fail their check.
TRUST = 0.5
#: Features that the classifier sees, each 0 or 1.
FEATURES = ["valid", "assigned", "named", "known", "announced", "other", "mixed", "long", *(f"is_{k}" for k in KINDS)]


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match with its place in code points: `id`, `text_hash`, `kind`, `start`, `end`, `value`, `before`.

    `before` is the context that the labelers see: 40 characters.
    """
    text = F.col(text_col)

    def matches(kind: str, pattern: str) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(40)).alias("before")))
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(found.alias("value"), gaps.alias("gap")).alias("found"))

    rows = (docs.where(F.regexp_like(text, F.lit(f"[0-9@]|{GIVEN}")))
            .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                    F.explode(F.array(*(matches(k, p) for k, p in PATTERNS.items()))).alias("m"))
            .select("id", "text_hash", "m.kind", F.posexplode("m.found").alias("nth", "f"))
            .where("f.value IS NOT NULL")
            .select("id", "text_hash", "kind", "nth", "f.value", "f.gap.gap", "f.gap.before").distinct())
    so_far = Window.partitionBy("id", "text_hash", "kind").orderBy("nth")
    size = F.length("value")
    return (rows.withColumn("end", F.sum(F.col("gap") + size).over(so_far))
            .select("id", "text_hash", "kind", (F.col("end") - size).alias("start"), "end", "value", "before"))


def valid(kind: Column, value: Column) -> Column:
    """Whether a match passes the check of its kind; long credentials need both digits and letters in number, short ones a mixture or four digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.forall(F.split(value, r"\."), lambda p: F.regexp_like(p, F.lit("^0*+([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    return (F.when(kind == "email", True).when(kind == "ip", parts).when(kind == "card", F.call_function("luhn_check", digits))
            .when(kind.isin("phone", "number"), F.length(digits).between(10, 15))
            .when(F.regexp_like(value, F.lit(KNOWN_KEYS)), True)
            .when(F.length(value) < 20, F.regexp_like(value, F.lit(r"[0-9]{4}|[0-9].*\p{L}|\p{L}.*[0-9!@#$%^&*+=_~]")))
            .otherwise((F.length(digits) >= 4) & (F.length(digits) < F.length(value) - 2)))


def described(found: DataFrame) -> DataFrame:
    """Adds the features of each candidate."""
    near = F.lower("before")
    values = {
        "valid": valid(F.col("kind"), F.col("value")),
        "assigned": F.regexp_like(near, F.lit(r"[:=]\s*[\"']?$")),
        "named": F.regexp_like(near, F.lit(rf"({KEY_NAMES})\W*$")),
        "known": F.regexp_like("value", F.lit(KNOWN_KEYS)),
        "announced": F.regexp_like(near, F.lit(rf"\b({CONTACT_WORDS})\W*$")),
        "other": F.regexp_like(near, F.lit(rf"\b({OTHER_WORDS})\W*$")),
        "mixed": F.regexp_like("value", F.lit("[A-Za-z].*[0-9].*[A-Za-z].*[0-9]")),
        "long": F.length("value") >= 32,
    } | {f"is_{k}": F.col("kind") == k for k in KINDS}
    return found.select("*", *(F.coalesce(v, F.lit(False)).cast("int").alias(n) for n, v in values.items()))


def votes() -> dict[str, Column]:
    """1 for personal data, -1 against, 0 for no opinion."""
    yes = lambda name: F.col(name) == 1
    return {
        "form": F.when(~yes("valid"), -1).when(~yes("is_secret") | yes("known") | yes("mixed") & yes("long"), 1).otherwise(0),
        "words": F.when(yes("other"), -1).when(yes("named") | yes("known") | yes("announced"), 1).otherwise(0),
        "context": F.when(yes("is_secret") & ~yes("assigned") & ~yes("known"), -1).when(yes("is_secret") & yes("assigned") | yes("announced"), 1).otherwise(0),
    }


def classifier(rows: DataFrame) -> Column:
    """Log odds that a described candidate is personal data, learned from the labelers' votes on `rows`."""
    opinions = votes()
    patterns = rows.groupBy(*(v.alias(n) for n, v in opinions.items()), *FEATURES).count().collect()
    _, weights = fit([(tuple(r[: len(opinions)]), r["count"]) for r in patterns], good_share=0.5, trust=TRUST)
    if not patterns:
        return F.lit(-1.0)
    spark, examples = rows.sparkSession, []
    for r in patterns:
        # The votes alone: most candidates being personal data does not make a failing one so.
        odds = 2.718281828459045 ** max(-30.0, min(30.0, sum(w[v] for w, v in zip(weights, r))))
        for label, share in ((1.0, odds / (1 + odds)), (0.0, 1 / (1 + odds))):
            examples.append(F.struct(F.lit(label).alias("label"), F.lit(max(share * r["count"], 1e-9)).alias("weight"),
                                     F.array(*(F.lit(float(r[n])) for n in FEATURES)).alias("x")))
    training = spark.range(1).select(F.inline(F.array(*examples))).select("label", "weight", array_to_vector("x").alias("features"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(training.coalesce(1))
    return reduce(lambda a, b: a + b, (F.lit(float(c)) * F.col(n) for c, n in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))


def spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every span: `id`, `text_hash`, `kind`, `start`, `end` (exclusive, in code points) and `base`.

    `base` marks matches that pass the check of their kind; others were accepted by the classifier
    and overlap no base span. Null and empty texts have none. Repeated rows share their spans.
    """
    found = written(described(candidates(docs, id_col, text_col)), "candidates")
    base = (F.col("valid") == 1) & ~F.col("kind").isin(*ADDED)
    judged = found.withColumn("base", base).withColumn("odds", classifier(found)).where("base OR odds >= 0")
    text = Window.partitionBy("id", "text_hash").orderBy("start", "end")
    earlier = F.max(F.when(F.col("base"), F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("base"), F.col("start"))).over(text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    return judged.withColumn("free", free).where("base OR free").select("id", "text_hash", "kind", "start", "end", "base")


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", broadcast_spans: int = 500_000) -> DataFrame:
    """Every row of `docs` as struct `row`, with `spans`: structs of `start`, `nth` of its kind, `kind`, `end`, `base`, in order.

    The spans are broadcast to the texts if there are at most `broadcast_spans`; else both are shuffled.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("nth")
    found = written(spans(docs, id_col, text_col), "spans")
    per_text = found.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(
        F.array_sort(F.collect_list(F.struct("start", order, "kind", "end", "base"))).alias("spans"))
    if found.count() <= broadcast_spans:
        per_text = F.broadcast(per_text)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("of_id")) & (F.xxhash64(f"row.{text_col}") == F.col("of_text"))
    none = F.array().cast("array<struct<start:bigint,nth:bigint,kind:string,end:bigint,base:boolean>>")
    return rows.join(per_text, same, "left").select("row", F.coalesce("spans", none).alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """`text` with every span replaced by its kind in angle brackets; overlapping spans are masked as one, named after the first."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        more = F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(kept, F.concat(F.lit("<"), s["kind"], F.lit(">")))).alias("parts"))
        longer = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(s["start"] >= state["at"], more).otherwise(longer)

    whole = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, start, add, whole))


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every span of its texts replaced by the kind of data."""
    text = F.col(f"row.{text_col}")
    clean = redacted(text, F.col("spans"))
    return with_spans(docs, id_col, text_col).select(
        *(clean.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the base kinds in every document, and where all spans lie."""
    found = with_spans(table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in KINDS[:4]]
    return found.select("row.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
