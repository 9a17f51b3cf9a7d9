"""Find credentials in texts: by known forms, and by how random a token looks.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. For the rest, every long token is read in the
encoding that its characters suggest (hexadecimal, base32 or base64) and its
symbols go through a battery of tests of randomness: chi-squared uniformity
over quarters of the alphabet, runs above and below its middle, and correlation
of neighbours. A random token passes them all.

So may some words, the short ones above all. Tokens made of letters of one case
are taken as words that show how often that happens: for each length, the bar
is set where words that clear it would be at most the share ``FALSE_SHARE`` of
all tokens that do. So are paths, file names and identifiers, whose parts
between separators and case changes read as words or numbers; these are never
reported.

Everything is built from SQL expressions. Positions count characters from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group whose length counts, least length
FORMS = (("assign", ASSIGN, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16))
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
# a word, a short word or version by itself, capitals before a word or by themselves, or a number; separators
PART = (r"(?=[A-Z]?[a-z]*[aeiouy]|[AEIOUY])[A-Z]?[a-z]{2,}|(?<![A-Za-z0-9])[A-Za-z][a-z]?[0-9]{0,3}(?![A-Za-z0-9])"
        r"|[A-Z]{2,5}(?=[A-Z][a-z]{2}|[^A-Za-z0-9]|$)|(?<![A-Za-z])[A-Z]{2,}(?![a-z])"
        r"|(?<![0-9])[0-9]{1,8}(?![A-Za-z0-9])|[+/_-]")
# runs of consonants that words don't have: shorter ones tell in tokens of one case and without separators
CONSONANTS = "[bcdfghjklmnpqrstvwxz]{6}|(?<![A-Z])[BCDFGHJKLMNPQRSTVWXZ]{6}"
ONE_CASE, FEWER_CONSONANTS = "^([a-z]+|[^a-z]+)$", "(?i)[bcdfghjklmnpqrstvwxz]{5}"
FALSE_SHARE = 0.05
BARS = 50
LENGTHS = (20, 24, 28, 32, 40, 48, 64, 96)
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
SPANS = "array<struct<start: int, kind: int, end: int, token: string>>"


def find(text: Column, kind: int, pattern: str, group: int, least: int, keep_token: bool = False) -> Column:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has ``least`` characters."""
    def every(number: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(number))

    # the text between matches tells where they are
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), every(0).alias("hit"), every(group).alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        (pair["hit"] if keep_token else F.lit(None).cast("string")).alias("token"))
        return F.struct(end.alias("at"), F.when(F.length(pair["value"]) >= least, F.array_append(
            done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    # most texts have no match, and one look tells
    return F.when(text.rlike(pattern), F.aggregate(pairs, nothing, step, lambda done: done["spans"])).otherwise(
        F.expr(f"cast(array() as {SPANS})"))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """How well ``token`` passes as random, 0 to 1: three times its least p-value, at most 1."""
    alphabet = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), ALPHABETS["hex"]).when(
        token.rlike("^[A-Z2-7]+$"), ALPHABETS["base32"]).otherwise(ALPHABETS["base64"])
    plain = F.translate(F.when(token.rlike("^[0-9A-F]+$"), F.lower(token)).otherwise(token), "-_", "+/")
    symbols = F.transform(F.split(plain, ""), lambda c: (F.instr(alphabet, c) - 1) / F.length(alphabet))
    # the parts below read the array of symbols, as fractions of the alphabet, several times
    return F.element_at(F.transform(F.array(symbols), _battery), 1)


def _battery(symbols: Column) -> Column:
    n = F.size(symbols)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def in_quarter(number: int) -> Column:
        return F.size(F.filter(symbols, lambda s: F.floor(s * 4) == number))

    chi = sum(F.pow(in_quarter(q) - n / 4, F.lit(2)) / (n / 4) for q in range(4))
    # Wilson and Hilferty: the cube root of chi-squared over its 3 degrees of freedom is nearly normal
    uniform = _tail((F.pow(chi / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
    following = F.slice(symbols, F.lit(2), n - 1)
    pairs = F.arrays_zip(F.slice(symbols, F.lit(1), n - 1).alias("a"), following.alias("b"))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5)))
    runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    product = total(F.transform(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5)))
    serial = 2 * _tail(F.abs(product) * 12 / F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))


def readable(token: Column) -> Column:
    """Whether ``token`` is made of parts that read as words and numbers."""
    return token.rlike("[A-Za-z]{3}") & ~token.rlike(CONSONANTS) & ~(
        token.rlike(ONE_CASE) & token.rlike(FEWER_CONSONANTS)) & (F.regexp_replace(token, PART, "") == "")


def _length_class(length: Column) -> Column:
    return sum((length >= least).cast("int") for least in LENGTHS)


def bars(docs: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """For each length class, the least ``randomness`` that makes a token a secret; above 1: none does."""
    tokens = docs.select(F.explode(find(F.coalesce("text", F.lit("")), 3, TOKEN, 0, 20, True)).alias("t")).select(
        F.col("t.token").alias("token"))
    counts = tokens.groupBy("token").count().select(
        _length_class(F.length("token")).alias("length"), F.floor(randomness(F.col("token")) * BARS).alias("bar"),
        (F.col("token").rlike("^([A-Z]?[a-z]+|[A-Z]+)$") | readable(F.col("token"))).alias("word")).groupBy("length", "bar").agg(
        F.count(F.when(F.col("word"), 1)).alias("words"), F.count(F.when(~F.col("word"), 1)).alias("others"))
    # a row per length class and bar at most
    found = {(row.length, row.bar): (row.words, row.others) for row in counts.collect()}
    out = []
    for length in range(len(LENGTHS) + 1):
        bar, words, others = 2.0, 0, 0
        for at in range(BARS, -1, -1):
            more = found.get((length, at), (0, 0))
            words, others = words + more[0], others + more[1]
            if others and at and words <= false_share * others:
                bar = at / BARS
        out.append(bar)
    return out


def with_spans(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with ``base_spans`` (known forms) and ``all_spans`` (and random tokens), by start, then kind.

    A span has ``start``, ``kind`` (0 assign, 1 access, 2 hex, 3 random) and
    ``end``. Random tokens that a known form covers whole are left out. Null and empty texts have no spans. Every row is judged by itself,
    so repeated rows get equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    least = F.array(*[F.lit(b) for b in bars(docs, false_share)])
    base = F.concat(*[find(text, i, pattern, group, size) for i, (_, pattern, group, size) in enumerate(FORMS)])
    out = docs.withColumn("base_spans", F.array_sort(base)).withColumn("__tokens", find(text, 3, TOKEN, 0, 20, True))
    secret = F.filter("__tokens", lambda t: ~F.exists("base_spans", lambda s: (s["start"] <= t["start"]) & (
        t["end"] <= s["end"])) & ~readable(t["token"]) & (
        randomness(t["token"]) >= F.element_at(least, _length_class(F.length(t["token"])) + 1)))
    return out.withColumn("all_spans", F.array_sort(F.concat("base_spans", secret))).drop("__tokens")


KINDS = [kind for kind, *_ in FORMS] + ["random"]


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1), s["start"], s["end"])), ",")


def report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of each known form, a digest of their spans, and all spans as text."""
    def number(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return with_spans(docs.select(F.col("doc_id").cast("long"), "text")).select(
        "doc_id", number(0), number(1), number(2), F.sha2(written("base_spans"), 256).alias("base_sha256"),
        written("all_spans").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets, such as ``[assign]``.

    Secrets that overlap are replaced as one, by the kind of the first. All
    other columns stay as they are, whatever their names.
    """
    text = F.col("text")
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        kind = F.element_at(F.array(*[F.lit(f"[{k}]") for k in KINDS]), span["kind"] + 1)
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        # a span that begins inside the one before only moves the end
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(gap, kind))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    clean = F.aggregate("all_spans", empty, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    # the other columns wait in one, so that none is taken for a column of spans
    others = F.struct(F.lit(0).alias("_"), *[
        F.col("`" + c.replace("`", "``") + "`").alias(c) for c in docs.columns if c != "text"])
    found = with_spans(docs.select("text", others.alias("row")))
    return found.withColumn("text", F.when(F.size("all_spans") > 0, clean).otherwise(text)).select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
