"""Find and redact secrets in texts with SQL functions only.

Three known shapes (assignments, cloud access keys, long hexadecimal runs) are matched by
pattern. Other long tokens pass a randomness battery: how evenly they use the alphabet of
their inferred encoding, how often they change character class, and how neighbouring symbols
correlate. Each statistic is measured against what ordinary writing would show, and a token is
reported if a false-discovery control over the whole corpus, kept per length class, admits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start:bigint,kind:int,end:bigint,token:string>"

#: Expected share of equal symbol pairs in ordinary writing, by alphabet size: letters repeat
#: by language, digits and hexadecimal words by habit.
ORDINARY_REPEATS = {10: 0.16, 16: 0.10, 26: 0.066, 32: 0.066, 64: 0.066}
CLASS_CHANGES = 0.12  # of neighbouring symbols in ordinary writing
LIKENESS = 0.5  # correlation of neighbouring symbols in ordinary mixed writing


def _spans(text: Column, pattern: str, kind: str, wanted=None, keep_token: bool = False) -> Column:
    """Leftmost, non-overlapping matches with code-point places, from the pieces between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    if wanted is not None:
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        (part["match"] if keep_token else F.lit("")).alias("token")).cast(SPAN)
        real = part["match"].isNotNull() if wanted is None else F.coalesce(wanted(part["value"]), F.lit(False))
        return F.struct(end.cast("bigint").alias("at"),
                        F.when(real, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(parts, start, step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_secrets(text: Column) -> Column:
    return F.sort_array(F.concat(
        _spans(text, ASSIGNMENT, "assign", wanted=lambda value: F.length(value) >= 8),
        _spans(text, ACCESS_KEY, "access"), _spans(text, HEXADECIMAL, "hex")))


def _alphabet(token: Column) -> Column:
    return (F.when(token.rlike("^[0-9]+$"), 10).when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
            .when(token.rlike("^([a-z]+|[A-Z]+)$"), 26).when(token.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64))


def surprise(token: Column) -> Column:
    """Stouffer's sum of the battery: standard deviations by which ``token`` is less like writing."""
    codes = F.transform(F.split(F.regexp_replace(token, "=+$", ""), ""), lambda c: F.ascii(c))
    codes = F.filter(codes, lambda c: c > 0)
    n = F.size(codes).cast("double")
    size = _alphabet(token).cast("double")
    repeats = F.lit(0.0)
    for letters, share in ORDINARY_REPEATS.items():
        repeats = F.when(size == letters, F.lit(share)).otherwise(repeats)
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, c: total + F.pow(
        F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)))
    chi_squared = size / n * squares - n
    expected = size * (1 + (n - 1) * repeats) - n
    spread = size / n * F.sqrt(2 * n * (n - 1) * repeats)
    evenness = (expected - chi_squared) / spread

    follows = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"),
                           F.slice(codes, F.lit(2), F.size(codes)).alias("b"))
    band = lambda c: F.when(c < 58, 0).when(c < 91, 1).otherwise(2)  # digits and signs, capitals, small letters
    changes = F.size(F.filter(follows, lambda p: band(p["a"]) != band(p["b"]))).cast("double")
    runs = (changes - CLASS_CHANGES * (n - 1)) / F.sqrt((n - 1) * CLASS_CHANGES * (1 - CLASS_CHANGES))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
    variance = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - mean) * (c - mean))
    shared = F.aggregate(follows, F.lit(0.0), lambda total, p: total + (p["a"] - mean) * (p["b"] - mean))
    correlation = (LIKENESS - shared / F.greatest(variance, F.lit(1e-9))) * F.sqrt(n)
    return F.when(size == 26, evenness - 1).otherwise((evenness + runs + correlation) / F.sqrt(F.lit(3.0)))


def tail_decades(z: Column) -> Column:
    """Quarter decades of the normal tail beyond ``z``, rounded down: 8 means p is at most 0.01."""
    z = F.greatest(z, F.lit(0.0))
    return F.floor(4 * (F.log10(F.lit(2.0)) + (0.717 * z + 0.416 * z * z) / F.log(F.lit(10.0)))).cast("int")


def random_tokens(text: Column, known: Column) -> Column:
    """Long tokens outside known secrets, each with its length class and tail probability class."""
    apart = F.filter(_spans(text, LONG_TOKEN, "random", keep_token=True), lambda s: ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return F.transform(apart, lambda s: F.struct(
        s.alias("span"), F.floor(F.log2(F.length(s["token"]))).cast("int").alias("length"),
        tail_decades(surprise(s["token"])).alias("tail")))


def admitted_tails(documents: DataFrame, false_share: float) -> dict[int, int]:
    """Benjamini-Hochberg per length class (powers of two) over counts of tail classes.

    The counts have at most a few hundred rows, whatever the corpus.
    """
    text = F.coalesce("text", F.lit(""))
    tests = (documents.select(text.alias("text"))
             .where(F.col("text").rlike(LONG_TOKEN))
             .select("text", known_secrets(F.col("text")).alias("known"))
             .select(F.explode(random_tokens(F.col("text"), F.col("known"))).alias("t"))
             .groupBy("t.length", F.least("t.tail", F.lit(80)).alias("tail")).agg(F.count(F.lit(1)).alias("n")))
    counts: dict[int, dict[int, int]] = {}
    for row in tests.collect():
        counts.setdefault(row["length"], {})[row["tail"]] = row["n"]
    admitted = {}
    for length, by_tail in counts.items():
        total = sum(by_tail.values())
        passing = [t for t in sorted(by_tail)
                   if total * 10 ** (-t / 4) <= false_share * sum(n for u, n in by_tail.items() if u >= t)]
        if passing:
            admitted[length] = passing[0]
    return admitted


def find_secrets(documents: DataFrame, keep: Column | None = None, false_share: float = 0.001) -> DataFrame:
    """(doc_id, row, text, base, spans) with sorted spans; a NULL text is searched as empty."""
    admitted = admitted_tails(documents, false_share)
    row = (keep if keep is not None else F.lit(None)).alias("row")
    found = (documents.select("doc_id", row, F.coalesce("text", F.lit("")).alias("text"))
             .select("*", known_secrets(F.col("text")).alias("base")))
    if not admitted:
        return found.withColumn("spans", F.col("base"))
    limits = F.create_map(*[F.lit(x) for pair in admitted.items() for x in pair])
    extra = F.transform(F.filter(random_tokens(F.col("text"), F.col("base")),
                                 lambda t: F.coalesce(t["tail"] >= limits[t["length"]], F.lit(False))),
                        lambda t: F.struct(t["span"]["start"].alias("start"), t["span"]["kind"].alias("kind"),
                                           t["span"]["end"].alias("end"), F.lit("").alias("token")).cast(SPAN))
    return found.withColumn("spans", F.sort_array(F.concat("base", extra)))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secrets_report(documents: DataFrame, false_share: float = 0.001) -> DataFrame:
    """Counts per known kind, a digest of the known spans, and all spans, per document."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS[:3])]
    return find_secrets(documents, false_share=false_share).select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[secret]", false_share: float = 0.001) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; a NULL text stays NULL."""
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns])
    text = F.col("text")

    def step(seen: Column, s: Column) -> Column:
        gap = F.substring(text, (seen["at"] + 1).cast("int"), F.greatest(s["start"] - seen["at"], F.lit(0)).cast("int"))
        apart = F.when(s["start"] >= seen["at"], F.concat(gap, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["out"], apart).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")), step,
                        lambda seen: F.concat(seen["out"], F.substring(text, (seen["at"] + 1).cast("int"),
                                                                       F.length(text))))
    changed = find_secrets(documents, row, false_share).select(
        "row", F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text")).alias("text"))
    replaced = {"text": F.col("text"), "n_chars": F.when(F.col("text").eqNullSafe(F.col("row.text")), F.col("row.n_chars"))
                .otherwise(F.length("text")) if "n_chars" in documents.columns else None}
    return changed.select(*[replaced.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns])
