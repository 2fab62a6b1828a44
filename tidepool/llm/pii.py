"""Personal data in texts.

Regular expressions propose spans, validators confirm numbers with check digits, and words nearby raise
the score of spans that prove little by themselves. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import running_total


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = _digits(match)
    return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _mod_97(match: Column) -> Column:
    """The check of international account numbers: rearranged, with letters as 10 to 35, it leaves 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    A span scores ``score``, plus half a point if one of ``context`` stands in the 40 characters before it.
    Groups in ``pattern`` neither backtrack nor recurse, so very long texts take linear time.

    ``hint`` is a pattern that is found faster, as it begins with a rare character. Every text with a valid
    match has to hold it; texts without it are not searched.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    score: float = 1.0
    context: str | None = None
    hint: str | None = None


# So many characters before a span are searched for context.
CONTEXT_WIDTH = 40

# Addresses and numbers that are personal data wherever they stand.
BASE_KINDS = (
    # A match starts where a run of its characters does, or where the match before ended.
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         hint=r"@[A-Za-z0-9-]++\."),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$"),
         hint=r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, hint=r"[0-9](?:[\x20-]?[0-9]){11}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.char_length(_digits(m)).between(9, 15)),
)
# More kinds, found by check digits or by the words before them.
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9])",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.4,
         r"(?i)(?:token|secret|password|passwd|api[ _-]?key|credential)",
         # Of 20 characters, at least ten stand on one side of a digit among them.
         hint=r"[0-9](?:[A-Za-z0-9_-]{10}|(?<=[A-Za-z0-9_-]{11}))"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.4,
         r"(?i)(?:\bssn\b|social security|national id|tax id)", hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
)


def _before(gaps: Column, matches: Column, width: int = CONTEXT_WIDTH) -> Column:
    """For each match the last ``width`` characters before it, earlier matches included.

    ``gaps`` holds what stands between a match and the one before it, of which the last ``width`` characters
    are enough. Ends of ever more neighbours are put together, so the work follows the number of matches.
    """
    def last(text: Column) -> Column:
        return F.right(text, F.lit(width))

    def at(texts: Column, i: Column) -> Column:
        return F.coalesce(F.get(texts, i), F.lit(""))

    def joined(ends: Column, texts: Column | None, back: int) -> Column:
        """Each of ``texts``, or of ``ends`` themselves, after the end that stands ``back`` places before it."""
        # The array around ``ends`` names them, so that they are computed once.
        return F.get(F.transform(F.array(ends), lambda every: F.transform(
            every if texts is None else texts, lambda x, i: last(F.concat(at(every, i - back), x)))), F.lit(0))

    ends, reach = F.zip_with(gaps, matches, lambda g, m: last(F.concat(g, m))), 1
    # A match has a character at least, so no more than ``width`` of them count.
    while reach < width:
        ends = joined(ends, None, reach)
        reach *= 2
    return joined(ends, gaps, 1)


def _matches(text: Column, kind: Kind) -> Column:
    """Matches of one kind in order; texts without its hint have none."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast("array<string>")) if kind.hint else found


def _gaps(text: Column, matches: Column, kind: Kind) -> Column:
    """Length and last characters of what stands between each match and the one before it."""
    between = F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches))
    return F.when(F.size(matches) > 0, F.transform(between, lambda b: F.struct(
        F.char_length(b).alias("length"), F.right(b, F.lit(CONTEXT_WIDTH)).alias("end"))))


def _spans(matches: Column, gaps: Column, order: int, kind: Kind) -> Column:
    """Spans of one kind, with their places counted in characters."""
    # A match ends after all gaps and matches up to it.
    ends = running_total(F.zip_with(gaps, matches, lambda g, m: g["length"] + F.char_length(m)))

    def span(z: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(z["before"].rlike(kind.context), 0.5).otherwise(0.0)
        return F.struct((z["end"] - F.char_length(z["match"])).alias("start"), F.lit(order).alias("order"),
                        z["end"].alias("end"), F.lit(kind.name).alias("kind"), z["match"].alias("match"),
                        score.cast("double").alias("score"))

    columns = [matches.alias("match"), ends.alias("end")]
    if kind.context:
        columns.append(_before(gaps["end"], matches).alias("before"))
    zipped = F.arrays_zip(*columns)
    valid = F.filter(zipped, lambda z: kind.valid(z["match"])) if kind.valid else zipped
    found = F.transform(valid, span)
    # Most texts have no match and skip the rest.
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(
        "array<struct<start:int,order:int,end:int,kind:string,match:string,score:double>>"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS,
                       min_score: float = 0.8) -> DataFrame:
    """Add ``spans`` (replacing such a column): the personal data of every whole text.

    Each span has ``start`` and ``end`` (in characters, end exclusive), ``kind``, ``match`` and ``score``.
    Spans are sorted by start and then in the order of ``kinds``. Spans of one kind never overlap, those of
    different kinds may. A match that fails its check is dropped without another try inside it. Null and
    empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    matches, gaps = ([f"__{name}_{i}" for i in range(len(kinds))] for name in ("matches", "gaps"))
    # Columns of their own keep Spark from searching a text again wherever its matches are used.
    searched = (docs.withColumns({m: _matches(text, k) for m, k in zip(matches, kinds, strict=True)})
                .withColumns({g: _gaps(text, F.col(m), k) for m, g, k in zip(matches, gaps, kinds, strict=True)}))
    every = F.array_sort(F.flatten(F.array(*[
        _spans(F.col(m), F.col(g), i, k) for i, (m, g, k) in enumerate(zip(matches, gaps, kinds, strict=True))])))
    return (searched.withColumn("spans", F.filter(every, lambda s: s["score"] >= min_score))
            .drop(*matches, *gaps))
