"""Secret scan: named patterns, and a randomness test battery for other tokens.

Long tokens are tested against the alphabet of their inferred encoding: a
chi-squared test of uniformity, a runs test, a test of serial correlation and
one of the letter pairs that are common in words. Text, names and paths fail
such tests and keys do not. The
Benjamini-Hochberg procedure sets, per length band, how small a p-value must be
for a token to be dismissed, so at most ``FALSE_DISMISSALS`` of the dismissed
tokens are expected to be random after all. Short tokens, where tests are weak,
do not loosen the bar for long ones. What is not dismissed is reported.

All work is done by built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwise.llm.storage import documents, stored

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_RUN = "[0-9a-f]{32,}"
#: Runs of 16 or more token characters. Under 20 they need a letter: card numbers, times and record numbers are no keys.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?![0-9+/_-]{16,19}(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{16,}+={0,2}"
KINDS = ["assign", "access", "hex", "random"]

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from narrow to wide: pattern of a whole token, and alphabet.
ENCODINGS = [
    ("[0-9a-f]+", _DIGITS + "abcdef"),
    ("[0-9A-F]+", _DIGITS + "ABCDEF"),
    ("[a-z]+", _LOWER),
    ("[A-Z]+", _UPPER),
    ("[A-Za-z]+", _UPPER + _LOWER),
    ("[A-Z2-7]+=*", _UPPER + "234567"),
    ("[0-9a-z]+", _DIGITS + _LOWER),
    ("[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
    ("[0-9A-Za-z+/]+=*", _UPPER + _LOWER + _DIGITS + "+/"),
    (".*", _UPPER + _LOWER + _DIGITS + "+/-_"),
]
#: Letter pairs that make up most of English, French, German and Spanish words.
COMMON_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma "
    "si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo "
    "ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op sa ke av ag ap gr od bo sp rd do uc ei ov rm ep tt sc "
    "da cr cl du qu ue au eu ux ck ht hr eh tz zu"
)
FALSE_DISMISSALS = 0.01
#: Lower bounds of the length bands.
LENGTH_BANDS = [16, 20, 32, 64, 256]


def _located(text: Column, pattern: str, kept) -> Column:
    """``start, end, hit`` (code points, end exclusive) of each match for which ``kept(match, group 2)`` holds."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if pattern == ASSIGNMENT else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), match["hit"].alias("hit")))
        keep = match["hit"].isNotNull() & kept(match["hit"], match["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution by its logistic approximation."""
    z = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _wordless(text: Column) -> Column:
    """Bound on the chance that random letters hold as many common pairs as the text does (Chernoff's); 1 for hexadecimal digits."""
    usual = len(set(COMMON_PAIRS.split())) / 26**2
    letters = F.split(F.lower(text), "")
    pairs = F.filter(F.zip_with(letters, F.slice(letters, 2, F.length(text)), lambda a, b: F.concat(a, b)), lambda p: p.rlike("^[a-z]{2}$"))
    n = F.size(pairs).cast("double")
    share = F.size(F.filter(pairs, lambda p: F.position(p, F.lit(COMMON_PAIRS)) > 0)) / F.greatest(n, F.lit(1.0))
    rest = F.greatest(1 - share, F.lit(1e-12))
    bound = F.exp(-n * (share * F.log(share / usual) + rest * F.log(rest / (1 - usual))))
    return F.when((share > usual) & ~text.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), bound).otherwise(1.0)


def alphabet_of(token: Column) -> Column:
    """The alphabet of the narrowest encoding that the token fits."""
    return reduce(lambda rest, e: F.when(token.rlike(f"^(?:{e[0]})$"), F.lit(e[1])).otherwise(rest), reversed(ENCODINGS), F.lit(ENCODINGS[-1][1]))


def randomness(text: Column, alphabet: Column) -> Column:
    """p-value of a token being uniform random in its alphabet: the smallest of four tests, corrected for their number.

    The tests read ``alphabet`` for every character, so it must be a stored column.
    """
    symbols = F.rtrim(text, F.lit("="))
    size, n = F.length(alphabet).cast("double"), F.length(symbols).cast("double")

    counts = F.transform(F.split(alphabet, ""), lambda c: (F.length(symbols) - F.length(F.replace(symbols, c, F.lit("")))).cast("double"))
    chi = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c) * size / n - n
    spread = 2 / (9 * (size - 1))
    uneven = _tail((F.pow(chi / (size - 1), 1 / 3) - (1 - spread)) / F.sqrt(spread))

    values = F.transform(F.split(symbols, ""), lambda c: F.position(c, alphabet).cast("double"))
    middle = (size + 1) / 2
    pairs = F.zip_with(F.slice(values, F.lit(1), (n - 1).cast("int")), F.slice(values, F.lit(2), (n - 1).cast("int")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + ((p["a"] > middle) != (p["b"] > middle)).cast("double"))
    streaks = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
    serial = 2 * _tail(F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12))
    return F.least(F.lit(1.0), 4 * F.least(uneven, streaks, serial, _wordless(text)))


def _band(length: Column) -> Column:
    return reduce(lambda band, low: F.when(length >= low, low).otherwise(band), LENGTH_BANDS[1:], F.lit(LENGTH_BANDS[0]))


def dismissal_limits(tokens: DataFrame) -> dict[int, float]:
    """The largest p-value dismissed in each length band (``band``, ``p``), found from counts on a fine logarithmic scale."""
    counted = tokens.groupBy("band", F.floor(-20 * F.log10(F.greatest("p", F.lit(1e-12)))).alias("step")).agg(F.count("*").alias("n"))
    smallest_first = Window.partitionBy("band").orderBy(F.desc("step"))
    largest_p = F.pow(F.lit(10.0), -F.col("step") / 20)
    passed = (
        counted.withColumn("rank", F.sum("n").over(smallest_first)).withColumn("all", F.sum("n").over(Window.partitionBy("band")))
        .filter(largest_p <= FALSE_DISMISSALS * F.col("rank") / F.col("all"))
    )
    return {row["band"]: row["limit"] for row in passed.groupBy("band").agg(F.max(largest_p).alias("limit")).collect()}


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start and then kind, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _marked(spans: str, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every document.

    The counts and ``base_sha256`` cover the three named patterns; ``spans``
    adds the tokens that pass as random and lie in no other span. A null or
    empty text has no spans, and repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    always = lambda hit, value: F.lit(True)
    found = docs.select(
        "doc_id",
        _located(text, ASSIGNMENT, lambda hit, value: F.length(value) >= 8).alias("assign"),
        _located(text, ACCESS_KEY, always).alias("access"), _located(text, HEX_RUN, always).alias("hex"), _located(text, TOKEN, always).alias("tokens"),
    )
    found = stored(
        found.select("doc_id", *[_marked(kind, k).alias(kind) for k, kind in enumerate(KINDS[:3])], "tokens"), "secret-spans"
    )
    tokens = found.select(F.explode(F.array_distinct("tokens.hit")).alias("token")).distinct()
    tokens = stored(tokens.select("token", _band(F.length("token")).alias("band"), alphabet_of(F.col("token")).alias("alphabet")), "secret-tokens")
    tested = stored(tokens.select("token", "band", randomness(F.col("token"), F.col("alphabet")).alias("p")), "secret-tests")
    limits = dismissal_limits(tested)
    limit = reduce(lambda rest, b: F.when(F.col("band") == b, limits[b]).otherwise(rest), limits, F.lit(0.0))
    random = tested.filter(F.col("p") > limit).select("token")

    named = found.select("*", F.concat(*KINDS[:3]).alias("base"))
    places = (
        named.filter(F.size("tokens") > 0).select("doc_id", "base", F.explode("tokens").alias("t"))
        .filter(~F.exists("base", lambda b: (b["start"] <= F.col("t.start")) & (b["end"] >= F.col("t.end"))))
        .select("doc_id", F.col("t.hit").alias("token"), F.col("t.start").alias("start"), F.col("t.end").alias("end"))
        .join(random, "token").groupBy("doc_id").agg(F.collect_set(F.struct("start", F.lit(3).alias("kind"), "end")).alias("random"))
    )
    every = F.when(F.col("random").isNull(), F.col("base")).otherwise(F.concat("base", "random"))
    return named.join(places, "doc_id", "left").select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return find_secrets(documents(spark, data_dir))
