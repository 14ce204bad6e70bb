"""Finds credentials in texts, with DataFrame operations only.

Three known forms are found by pattern. Other secrets are found by their randomness. A long run of key
characters is divided where it holds plain words, as in a path. A window slides over each stretch that is
left, and the Shannon entropy of its characters is kept up to date from the counts of the character that
enters and the one that leaves. A stretch whose entropy exceeds the limit of its class of characters
(hexadecimal, letters of one case with digits, or base 64) is a secret, unless an allow-list of harmless
forms explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.llm.texts import texts_of

# Kind, a cheap test that must hold, the pattern, its group to measure, and that group's least length.
KNOWN = (
    (
        "assign",
        r"(?i)password|passwd|secret|token|api_?key",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    ("access", "AKIA", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32}", r"[0-9a-f]+", 0, 32),
)

# Long runs of key characters, in which keys are looked for.
RUN = r"[A-Za-z0-9+/_=-]{20,}+"
# What stands between signs and is a word with a short number, or a number.
_NAMED = r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+)(?![A-Za-z0-9+])"
# A key is a stretch of a run without such words, so a path or name before it stays outside; or the
# hexadecimal number after 0x.
KEY = (
    r"(?<=0[xX])[0-9A-Fa-f]{20,}+"
    rf"|(?<![A-Za-z0-9+])(?!0[xX]|{_NAMED})[A-Za-z0-9+]++(?:[/_=-](?!{_NAMED})[A-Za-z0-9+]++)*+=*+"
)
WINDOW = 20
# Bits per character that a window must exceed, for each class. Twenty random characters have
# about 3.4 bits in hexadecimal, 3.8 in letters of one case with digits, and 4.1 in base 64.
HEX_BITS, ONE_CASE_BITS, BASE64_BITS = 3.0, 3.4, 3.6

# Harmless forms: UUIDs, which are taken out of a run first, placeholders, and words of one case with numbers.
UUID = r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![A-Za-z0-9])"
ALLOWED = (
    r"(?i)example|placeholder|changeme|dummy|abcdefgh|01234567",
    r"^(?:[a-z]{4,}+[0-9]{0,4}+)++$|^(?:[A-Z]{4,}+[0-9]{0,4}+)++$",
)
# Names written as in SomeLongName2: words make up at least this share of them.
JOINED_WORD, WORD_SHARE = "[A-Z]?[a-z]{2,}", 0.7

# Characters of a run that are examined together; neighbouring parts share all windows between them.
PART = 256

_SPAN = "array<struct<start:int,end:int,kind:string>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches, from left to right without overlap, in characters.

    The lengths of the matches and of the texts between them give the positions.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, hit: Column) -> Column:
        begin = done["at"] + F.length(hit["gap"])
        end = begin + F.length(hit["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        enough = F.length(hit["value"]) >= least
        return F.struct(end.alias("at"), F.when(enough, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    zipped = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))
    return F.aggregate(zipped, start, add, lambda done: done["spans"])


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)


def _times(text: Column, character: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, character, F.lit("")))


def peak_entropy(run: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters of ``run``."""
    step = PART - window + 1
    parts = F.sequence(F.lit(0), F.floor((F.length(run) - window) / step).cast("int"))
    return F.array_max(F.transform(parts, lambda i: _peak(F.substr(run, i * step + 1, F.lit(PART)), window)))


def _peak(run: Column, window: int) -> Column:
    first = F.substring(run, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda t, c: t + F.when(c != "", _weight(_times(first, c))).otherwise(0.0))

    def slide(state: Column, at: Column) -> Column:
        stays = F.substr(run, at + 1, F.lit(window - 1))
        leaves, enters = _times(stays, F.substr(run, at, F.lit(1))), _times(stays, F.substr(run, at + window, F.lit(1)))
        total = state["total"] - _weight(leaves + 1) + _weight(leaves) - _weight(enters) + _weight(enters + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    moves = F.when(F.length(run) > window, F.sequence(F.lit(1), F.length(run) - window)).otherwise(F.array().cast("array<int>"))
    state = F.struct(total.alias("total"), total.alias("least"))
    return F.aggregate(moves, state, slide, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _random(key: Column) -> Column:
    """Whether a stretch of key characters is a secret by its entropy."""
    mixed = key.rlike("[0-9]") & key.rlike("[A-Za-z]")
    harmless = F.lit(False)
    for form in ALLOWED:
        harmless = harmless | key.rlike(form)
    two_cases = key.rlike("[A-Z]") & key.rlike("[a-z]")
    other = F.length(F.regexp_replace(key, JOINED_WORD, ""))
    harmless = harmless | (two_cases & (other <= (1 - WORD_SHARE) * F.length(key)))
    limit = F.when(key.rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(two_cases, BASE64_BITS).otherwise(ONE_CASE_BITS)
    return mixed & ~harmless & (peak_entropy(key) > limit)


def _secrets_in(text: Column, start: Column) -> Column:
    """The keys in a ``text`` that begins at ``start``."""
    text = F.regexp_replace(text, UUID, " " * 36)
    spans = F.filter(
        _spans(text, "entropy", KEY, 0, WINDOW), lambda s: _random(F.substr(text, s["start"] + 1, s["end"] - s["start"]))
    )
    return F.transform(
        spans, lambda s: F.struct((start + s["start"]).alias("start"), (start + s["end"]).alias("end"), s["kind"].alias("kind"))
    )


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """Every row with ``spans``: start, end (exclusive, in characters) and kind of each secret.

    Kinds are those of ``KNOWN`` and ``entropy``, which never overlaps a span of a known kind. Spans are
    sorted by start, then by kind in that order. An empty or null text has none. Texts and runs of any length
    are read whole, and rows that repeat an id are looked at one by one.
    """
    found = texts_of(docs, *keep)
    text = F.col("text")
    none = F.array().cast(_SPAN)
    for kind, test, pattern, group, least in KNOWN:
        found = found.withColumn(f"_{kind}", F.when(text.rlike(test), _spans(text, kind, pattern, group, least)).otherwise(none))
    runs = F.when(text.rlike(RUN), _spans(text, "entropy", RUN, 0, WINDOW)).otherwise(none)
    known = F.concat(*[F.col(f"_{kind}") for kind, *_ in KNOWN])
    found = found.withColumn("_known", known).withColumn("_runs", runs)

    def outside(run: Column) -> Column:
        """The text of a run, with spaces in place of known spans."""
        start, end = run["start"], run["end"]
        overlapping = F.filter("_known", lambda k: (k["start"] < end) & (start < k["end"]))

        def blank(rest: Column, k: Column) -> Column:
            first = F.greatest(k["start"], start)
            return F.overlay(rest, F.repeat(F.lit(" "), F.least(k["end"], end) - first), first - start + 1)

        rest = F.aggregate(overlapping, F.substr(text, start + 1, end - start), blank)
        return F.struct(start.alias("start"), rest.alias("text"))

    found = found.withColumn("_runs", F.transform("_runs", outside))
    order = F.create_map(*[F.lit(x) for i, (kind, *_) in enumerate(KNOWN) for x in (kind, i)], F.lit("entropy"), F.lit(len(KNOWN)))
    spans = F.concat("_known", F.flatten(F.transform("_runs", lambda run: _secrets_in(run["text"], run["start"]))))
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", "text", *keep, spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mask``; overlapping spans are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        apart = (span["start"] >= state["at"]) & (span["end"] > 0)
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"),
        )

    rest = F.aggregate(spans, start, replace, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)
