"""Personal data found by patterns, confirmed by checksums and nearby words."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before and after a span that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
# Matches that are placed together; see ``_fold``.
BLOCK = 256
# The score from which a span counts as personal data.
THRESHOLD = 0.5

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans.  A match that fails ``valid`` is dropped;
    others score ``base``, and ``context`` words nearby add
    ``CONTEXT_SCORE``.  A quick test
    for ``hint``, a character class, spares texts that cannot match.
    """

    name: str
    pattern: str
    hint: str
    base: float
    context: str = ""


# Repeats are possessive and patterns do not start amid a run that they have
# already tried, so even a text that is one long run takes linear time.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.8, "card|visa|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|tel|call|mobil"),
    # Account numbers: a country, two check digits and groups of characters.  The
    # country's length says where a number ends, whatever word or number follows.
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        0.8,
        "iban|bank|account|konto|compte|cuenta",
    ),
    # Social security numbers look like other numbers: only a context word confirms them.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]",
        0.2,
        "ssn|social security|tax id",
    ),
)
# The kinds that need no context word, in the order of the summary.
BASE_KINDS = ("email", "ip", "card", "phone")


SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"


def mod_97(account: Column) -> Column:
    """The ISO 7064 remainder of an account number without spaces; 1 if it is valid."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(turned, at, F.lit(1)))
        digit = F.when(code < 58, code - 48).otherwise(code - 55)
        return (rest * F.when(digit < 10, 10).otherwise(100) + digit) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)


def _valid(kind: Kind, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind.name == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind.name == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    if kind.name == "iban":
        return mod_97(F.regexp_replace(match, " ", "")) == 1
    return match.isNotNull()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _fold(
    items: Column,
    text: Column,
    empty: Column,
    part: Callable[[Column, Column], tuple[Column, Column]],
    step: Callable[[Column, Column, Column], Column],
) -> Column:
    """``(at, out)`` after all items, from left to right, in time that grows with their number.

    ``step`` takes the state ``(at, out)``, an item and a ``(start, text)`` to cut
    from, and returns the next state; ``empty`` is an empty ``out``.  Items come
    in blocks of ``BLOCK``, so that only a short list is copied for each one, and
    short stretches of text are searched for their characters.  ``part`` names
    the stretch of a block: its start and end.
    """

    def state(at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"))

    def fold_block(done: Column, block: Column) -> Column:
        start, end = part(done.at, block)
        stretch = F.struct(start.alias("start"), F.substring(text, start + 1, end - start).alias("text"))
        folded = _let(
            stretch, lambda own: F.aggregate(block, state(done.at, empty), lambda s, item: step(s, item, own))
        )
        return _let(folded, lambda x: state(x.at, F.concat(done.out, F.array(x.out))))

    def fold_all(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
            state(F.lit(0), F.slice(F.array(empty), 1, 0)),
            lambda done, nth: _let(
                F.slice(items, nth * BLOCK + 1, F.lit(BLOCK)), lambda block: fold_block(done, block)
            ),
            lambda done: state(done.at, F.flatten(done.out)),
        )

    return _let(items, lambda found: F.when(F.size(found) > 0, fold_all(found)).otherwise(state(F.lit(0), empty)))


def _spans_of(text: Column, kind: Kind) -> Column:
    """The spans of one kind, from left to right.

    The text between matches says where each match starts.  Only matches that
    hold are collected, so tables full of other numbers cost little.
    """
    none = F.array().cast(SPANS)

    def part(at: Column, block: Column) -> tuple[Column, Column]:
        if not kind.context:
            return at, at
        length = F.aggregate(block, F.lit(0), lambda n, pair: n + F.length(pair.before) + F.length(pair.match))
        return F.greatest(at - CONTEXT_CHARS, F.lit(0)), at + length + CONTEXT_CHARS

    def place(state: Column, pair: Column, stretch: Column) -> Column:
        start = state.at + F.length(pair.before)
        end = start + F.length(pair.match)
        score = F.lit(kind.base)
        if kind.context:
            near = F.substring(
                stretch.text,
                F.greatest(start - CONTEXT_CHARS, F.lit(0)) - stretch.start + 1,
                F.length(pair.match) + 2 * CONTEXT_CHARS,
            )
            named = F.lower(near).rlike(rf"\b(?:{kind.context})")
            score = score + F.when(named, CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")
        )
        holds = _valid(kind, pair.match)
        kept = F.when(holds, F.filter(F.array(span), lambda s: s.score >= THRESHOLD)).otherwise(none)
        return F.struct(
            end.alias("at"),
            F.when(F.size(kept) > 0, F.concat(state.out, kept)).otherwise(state.out).alias("out"),
        )

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.zip_with(
        F.slice(F.split(text, kind.pattern), F.lit(1), F.size(matches)),
        matches,
        lambda before, match: F.struct(before.alias("before"), match.alias("match")),
    )
    return F.when(text.rlike(kind.hint), _fold(pairs, text, none, part, place).out).otherwise(none)


def find_spans(text: Column) -> Column:
    """All spans of personal data: ``array<(start, end, kind, score)>``.

    By kind as listed in ``KINDS``, then by start; code points, end exclusive.
    Spans of one kind do not overlap, those of different kinds may.  NULL and
    empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans_of(text, kind) for kind in KINDS))


def annotate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row; see ``find_spans``."""
    return docs.select(F.col(id_col), find_spans(F.col(text_col)).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, like ``[EMAIL]``.

    Overlapping spans become one mark, of the kind that starts first.  Other
    columns, and texts without personal data, stay as they are.
    """
    marked = docs.select(F.struct("*").alias("row"), find_spans(F.col(text_col)).alias("spans"))
    text = F.col(f"row.{text_col}")

    def part(at: Column, block: Column) -> tuple[Column, Column]:
        return at, F.greatest(at, F.element_at(block, -1).start)

    def cut(state: Column, span: Column, stretch: Column) -> Column:
        clear = F.substring(stretch.text, state.at - stretch.start + 1, span.start - state.at)
        mark = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            F.greatest(state.at, span.end).alias("at"),
            F.when(span.start < state.at, state.out)
            .otherwise(F.concat(state.out, F.array(clear, mark)))
            .alias("out"),
        )

    clean = _let(
        _fold(F.array_sort("spans"), text, F.array().cast("array<string>"), part, cut),
        lambda done: F.concat(F.array_join(done.out, ""), F.substring(text, done.at + 1, F.length(text))),
    )
    changed = F.when(F.size("spans") > 0, clean).otherwise(text)
    return marked.select(
        *(
            changed.alias(c) if c == text_col else F.col("row").getField(c).alias(c)
            for c in docs.columns
        )
    )
