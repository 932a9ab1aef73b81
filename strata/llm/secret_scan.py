"""Finding secrets in texts, by known forms and by tests of randomness.

Passwords in assignments, access keys and long hex strings are found by pattern.
Other keys are strings of letters and digits that look drawn at random: each
long enough string is tested, in the encoding that its characters suggest, for
even use of the alphabet (chi-squared), for runs above and below its middle, and
for serial correlation. Strings that clearly fail, such as repeated characters or
an alphabet in order, are set aside.

Short names, slugs and dated paths often pass these tests. So each string is also
tested against a model of ordinary writing, and is reported as ``random`` only if
it does not fit. Where to draw the line is decided for strings of similar length
together, so that at most a given share of those reported are in fact ordinary
(Benjamini-Hochberg).

All of this is built from SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import free_name

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, and a condition that each match ``m`` must meet.
PATTERNS = (
    ("assign", ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 1)) >= 12),
    ("access", r"AKIA[A-Z0-9]{14,}", None),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", None),
)
KINDS = ("assign", "access", "hex", "random")

# Strings worth testing: 20 characters or more of a word-like code, with digits and letters.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
# Encodings by the characters of a string, narrowest first: test, alphabet.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
LEAST_RANDOMNESS = 0.001  # one or two random strings in a thousand lie below
STEPS_PER_DECADE, SMALLEST_DECADE = 20, 15

# Ordinary names and paths: how often a lower-case letter, capital, digit or separator is followed by each of these.
FOLLOWS = {"a": (0.78, 0.04, 0.04, 0.14), "A": (0.50, 0.35, 0.06, 0.09), "0": (0.08, 0.05, 0.65, 0.22), "+": (0.70, 0.13, 0.15, 0.02)}
# What each letter (a row for a, b, ...) costs after another in words of several languages: thirds of a bit, in base 36.
LETTER_COSTS = (
    "hfcefohkdqlbe6hgqab7cklmjs", "bjhk6mnpdhr4mmalsffkcqrofq", "apilbor4bsdemp7mtfibgqrtmt", "ahkg5jmf8prfmf8mreccfoiolt",
    "ajfadjkjcrpeh8hil69djjlhnk", "ajjj9ckh7rndli8kqbeacmnpin", "9hjm5mgcbsneidcksbbeflkrml", "7glq5tmdbwmfoealtfdbjmhwom",
    "fhcgaignlroef58iogc9qiqmwi", "4jgg9jkkdkikjjahkjakbjjllm", "cjli3jiianlekgeinhbhglgoio", "anlg5kor8pp9moblsnffgnss8t",
    "7fmk5noq8rnifkbasnekfpqrjt", "bhe99k8fdrkgmfckohb7ijjuoo", "iiffkdjqgplfe4hgq8df8jhprs", "7nki8bohdtnbmmads9fceooset",
    "kmmknmmmknlhllnllhhk0lkmnm", "9hhi4mhgasjggfbkqdcchkkwio", "elbl8ml8bojhjjdflic5epltjt", "bkjm8np66xpimjckuceeiokrhg",
    "ddfj7jijesmce7feobcanlnbsn", "8nlm3nmo6rqljmdmqlilooppop", "9nkkcnn2arnjlfcmrdfmoplppr", "bibi8hnkboofekd8hfe7lhnghm",
    "cfhi9jjecpndebb9pea9klfmlj", "bfgj6lihbkighlfiliff5jmojg",
)

_SPAN = "struct<start:int,kind:int,end:int,found:string>"


SLICE = 256  # elements of an array that are worked through at once


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times but computes it once."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a state; ``step`` gives the next state and an array of results.

    Adding to an array copies it, so results are gathered in slices: time then grows
    with the number of items, not with its square.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(so_far: Column, item: Column) -> Column:
        after, found = step(so_far["state"], item)
        return F.struct(after.alias("state"), F.concat(so_far["found"], found).alias("found"))

    def scan(array: Column) -> Column:
        def part(so_far: Column, first: Column) -> Column:
            done = F.aggregate(F.slice(array, first, F.lit(SLICE)), F.struct(so_far["state"].alias("state"), none.alias("found")), one)
            return _with(done, lambda d: F.struct(d["state"].alias("state"), F.concat(so_far["parts"], F.array(d["found"])).alias("parts")))

        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("parts"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(array), F.lit(SLICE)), start, part)["parts"])

    return _with(items, lambda array: F.when(F.size(array) > 0, scan(array)).otherwise(none))


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """The matches of a pattern with their positions: code points, end exclusive."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["between"])
        end = start + F.length(F.coalesce(piece["found"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["found"].alias("found")).cast(_SPAN)
        return end, F.when(piece["found"].isNull(), none).otherwise(F.array(span))

    return F.when(F.regexp_like(text, F.lit(pattern)), _scan(pieces, F.lit(0), step, _SPAN)).otherwise(none)


def _apart(random: Column, base: Column) -> Column:
    """The random strings that do not lie within a span of another kind."""

    def step(reach: Column, span: Column) -> tuple[Column, Column]:
        inside = (span["kind"] < 3) | (span["end"] <= reach)
        return F.when(span["kind"] < 3, F.greatest(reach, span["end"])).otherwise(reach), F.when(inside, F.array().cast(f"array<{_SPAN}>")).otherwise(F.array(span))

    # In order of their starts, spans of other kinds first.
    return F.when(F.size(base) > 0, _scan(F.array_sort(F.concat(base, random)), F.lit(0), step, _SPAN)).otherwise(random)


def _where(spans: Column, keep: Callable[[Column], Column] | None) -> Column:
    return spans if keep is None else F.filter(spans, lambda m: keep(m["found"]))


def _two_sided(z: Column) -> Column:
    """Chance that a standard normal value lies further from 0 than ``z`` (logistic approximation)."""
    z = F.least(F.abs(z), F.lit(12.0))
    return F.least(F.lit(1.0), 2 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def randomness(candidate: Column) -> Column:
    """How well a string of letters and digits fits random draws from its encoding's alphabet.

    The smallest of three tests' chances, times three: near 0 for ordinary
    writing, and evenly spread for random strings.
    """
    code = F.translate(candidate, "-_", "+/")
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.regexp_like(code, F.lit(pattern)), F.lit(letters)).otherwise(alphabet)
    one = F.array(F.struct(F.split(code, "").alias("c"), alphabet.alias("a"), F.length(alphabet).cast("double").alias("k")))

    def values(s: Column) -> Column:
        return F.struct(F.transform(F.filter(s["c"], lambda c: c != ""), lambda c: F.instr(s["a"], c).cast("double") - 1).alias("v"), s["k"].alias("k"))

    def moments(s: Column) -> Column:
        v, k = s["v"], s["k"]
        n = F.size(v).cast("double")
        add = lambda array, value: F.aggregate(array, F.lit(0.0), lambda a, x: a + value(x))
        repeats = add(F.array_distinct(v), lambda d: F.pow(F.size(F.filter(v, lambda x: x == d)).cast("double"), F.lit(2.0)))
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        mean = add(v, lambda x: x) / n
        return F.struct(
            n.alias("n"), k.alias("k"), repeats.alias("repeats"),
            add(v, lambda x: F.when(x >= k / 2, 1.0).otherwise(0.0)).alias("high"),
            add(pairs, lambda p: F.when((p["x"] >= k / 2) != (p["y"] >= k / 2), 1.0).otherwise(0.0)).alias("turns"),
            add(v, lambda x: (x - mean) * (x - mean)).alias("spread"),
            add(pairs, lambda p: (p["x"] - mean) * (p["y"] - mean)).alias("lagged"),
        )

    def chance(m: Column) -> Column:
        n, k = m["n"], m["k"]
        free = k - 1
        chi = k / n * m["repeats"] - n
        uneven = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        expected = 1 + 2 * m["high"] * (n - m["high"]) / n
        varied = (expected - 1) * (expected - 2) / (n - 1)
        runs = F.when(varied > 0, (m["turns"] + 1 - expected) / F.sqrt(varied)).otherwise(12.0)
        serial = F.when(m["spread"] > 0, m["lagged"] / m["spread"] * F.sqrt(n)).otherwise(12.0)
        tests = (F.when(uneven > 0, _two_sided(uneven)).otherwise(1.0), _two_sided(runs), _two_sided(serial))
        return F.least(F.lit(1.0), 3 * F.least(*tests))

    return F.transform(F.transform(F.transform(one, values), moments), chance)[0]


def _pair_costs() -> str:
    """Bits that each character costs after each other one in ordinary writing, as a list for SQL."""
    letters = ENCODINGS[-1][1]
    kind = lambda c: "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "+"

    def cost(x: str, y: str) -> float:
        bits = -math.log2(FOLLOWS[kind(x)]["aA0+".index(kind(y))])
        if not y.isalpha():
            return bits + math.log2(10 if y.isdigit() else 2)
        return bits + (int(LETTER_COSTS[ord(x.lower()) - 97][ord(y.lower()) - 97], 36) / 3 if x.isalpha() else math.log2(26))

    return ",".join(f"{cost(x, y):.3f}" for x in letters for y in letters)


def ordinariness(candidate: Column) -> Column:
    """Bound on the chance that ordinary writing resembles random draws as much as this string does.

    The string's chance in ordinary writing over its chance as random draws from
    its encoding's alphabet: by Markov's inequality, ordinary strings have a ratio
    below p with a chance of p at most.
    """
    letters = ENCODINGS[-1][1]
    code = F.translate(candidate, "-_", "+/")
    bits = F.lit(math.log2(len(letters)))
    for pattern, alphabet in reversed(ENCODINGS[:-1]):
        bits = F.when(F.regexp_like(code, F.lit(pattern)), math.log2(len(alphabet))).otherwise(bits)
    costs = F.split(F.lit(_pair_costs()), ",").cast("array<double>")
    places = F.transform(F.filter(F.split(code, ""), lambda c: c != ""), lambda c: F.instr(F.lit(letters), c) - 1)

    def bound(s: Column) -> Column:
        at = s["at"]
        pairs = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1), lambda x, y: F.get(costs, x * len(letters) + y))
        # The first character costs the same either way; any of the encodings may be the one that fits.
        excess = F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x) - (F.size(at) - 1) * s["bits"] - math.log2(len(ENCODINGS))
        return F.pow(F.lit(2.0), -F.greatest(F.lit(0.0), F.least(F.lit(1000.0), excess)))

    return F.transform(F.array(F.struct(places.alias("at"), bits.alias("bits"))), bound)[0]


def _length_band(found: Column) -> Column:
    """Strings of 20 to 31 characters, then by doublings of the length."""
    return F.least(F.floor(F.log2(F.length(found).cast("double"))), F.lit(12)).cast("int")


def _chance_ordinary(found: Column) -> Column:
    return F.when(randomness(found) > LEAST_RANDOMNESS, ordinariness(found)).otherwise(1.0)


def random_below(candidates: DataFrame, false_share: float = 0.05) -> dict[int, float]:
    """By length band, the chance of being ordinary up to which strings are reported.

    ``candidates`` has ``band`` and ``chance``. Chances are counted in 20 steps a
    decade, so what reaches the driver is a few numbers a band at any size.
    """
    step = F.least(F.lit(STEPS_PER_DECADE * SMALLEST_DECADE), F.floor(-F.log10(F.greatest("chance", F.lit(1e-300))) * STEPS_PER_DECADE))
    counts: dict[int, dict[int, int]] = {}
    for band, at, n in candidates.groupBy("band", step.cast("int").alias("step")).count().collect():
        counts.setdefault(band, {})[at] = n
    limits = {}
    for band, by_step in counts.items():
        total, below, limits[band] = sum(by_step.values()), 0, 0.0
        for at in sorted(by_step, reverse=True):
            below += by_step[at]
            upper = 10 ** (-at / STEPS_PER_DECADE)
            if upper <= false_share * below / total:
                limits[band] = upper
    return limits


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.05) -> DataFrame:
    """Add an array column ``secrets`` of spans ``(start, kind, end, found)``, in order.

    ``kind`` counts from 0 in ``KINDS``. Positions are code points of the whole
    text, end exclusive. A null text is empty. Random strings that lie within a
    span of another kind are neither tested nor reported again.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    at, parts = free_name(docs, "secrets"), free_name(docs, "parts")

    def split(df: DataFrame) -> DataFrame:
        spans = [_matches(F.col(parts)["text"], kind, pattern) for kind, (_, pattern, _) in enumerate(PATTERNS)]
        kept = [_where(s, keep) for s, (_, _, keep) in zip(spans, PATTERNS)]
        found = df.withColumn(parts, F.struct(whole.alias("text")))
        found = found.withColumn(parts, F.struct(F.concat(*kept).alias("base"), _matches(F.col(parts)["text"], 3, CANDIDATE).alias("random")))
        return found.withColumn(parts, F.struct(F.col(parts)["base"].alias("base"), _apart(F.col(parts)["random"], F.col(parts)["base"]).alias("random")))

    tested = split(docs.where(F.regexp_like(whole, F.lit(CANDIDATE)))).select(F.explode(F.col(parts)["random"]["found"]).alias("found"))
    limits = random_below(tested.select(_length_band(F.col("found")).alias("band"), _chance_ordinary(F.col("found")).alias("chance")), false_share)
    by_band = F.create_map(*[x for band, value in limits.items() for x in (F.lit(band), F.lit(value))]) if limits else None

    def unusual(m: Column) -> Column:
        return (_chance_ordinary(m["found"]) <= F.coalesce(F.element_at(by_band, _length_band(m["found"])), F.lit(0.0)))

    base = split(docs)
    random = F.filter(F.col(parts)["random"], unusual) if limits else F.array().cast(f"array<{_SPAN}>")
    return base.withColumn(at, F.array_sort(F.concat(F.col(parts)["base"], random))).drop(parts)


def told(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """Replace each span of a text; spans that overlap are replaced as one."""

    def replace(whole: Column, spans: Column) -> Column:
        def part(so_far: Column, first: Column) -> Column:
            own = F.slice(spans, first, F.lit(SLICE))
            # Cut the part of the text at hand out first: finding a place takes time in proportion to its distance.
            near = F.substring(whole, so_far["at"] + 1, F.greatest(F.lit(0), F.array_max(own["end"]) - so_far["at"]))
            return _with(F.struct(near.alias("text"), own.alias("spans"), so_far.alias("before")), cut)

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
        finish = lambda s: F.concat(F.array_join(s["done"], ""), F.substring(whole, s["at"] + 1, F.length(whole)))
        return F.aggregate(F.sequence(F.lit(1), F.size(spans), F.lit(SLICE)), start, part, finish)

    def cut(piece: Column) -> Column:
        first = piece["before"]["at"]

        def step(so_far: Column, span: Column) -> Column:
            between = F.substring(piece["text"], so_far["at"] - first + 1, span["start"] - so_far["at"])
            added = F.when(span["start"] >= so_far["at"], F.concat(so_far["done"], F.array(between, F.lit(by)))).otherwise(so_far["done"])
            return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), added.alias("done"))

        done = F.aggregate(piece["spans"], F.struct(first.alias("at"), F.array().cast("array<string>").alias("done")), step)
        return _with(done, lambda d: F.struct(d["at"].alias("at"), F.concat(piece["before"]["done"], F.array(F.array_join(d["done"], ""))).alias("done")))

    both = F.struct(text.alias("text"), spans.alias("spans"))
    return F.when(F.size(spans) > 0, _with(both, lambda b: replace(b["text"], b["spans"]))).otherwise(text)
