"""SQL expressions that generate candidate PII spans and extract format and context features.

Patterns use possessive quantifiers and are anchored to the start of a character run. They find the
same matches as their backtracking forms, but in linear time and without recursion on long runs.
"""

from __future__ import annotations

from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
_CONTEXT_CHARS = 32


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of positive numbers, by doubling in O(n log n).

    ``combine_template`` is a format string with two operands, such as ``{} + {}``.
    """
    combine_sql = combine_template.format(
        "own", "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    )
    return let_sql(
        "items",
        values,
        "aggregate(sequence(0, int(log2(size(items) + 1))), items, "
        f"(totals, step) -> transform(totals, (own, place) -> {combine_sql}))",
    )


def luhn_check_sql(digits: str) -> str:
    # Double every second digit from the right and sum the digits of the result.
    doubled_digit_sums = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
    terms_sql = (
        f"transform(regexp_extract_all(reverse({digits}), '[0-9]', 0), "
        f"(digit, place) -> if(place % 2 = 0, int(digit), {doubled_digit_sums}[int(digit)]))"
    )
    return f"aggregate({terms_sql}, 0, (total, term) -> total + term) % 10 = 0"


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches are candidates.

    Matches that satisfy the ``certain`` SQL predicate bypass the model.
    """

    kind: str
    pattern: str
    certain: str = "false"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_OCTET = "0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_IS_CARD = f"if(length({_DIGITS}) BETWEEN 14 AND 19, {luhn_check_sql(_DIGITS)}, false)"
# An issuer prefix, with digits grouped 4-4-4-4 or 4-6-5 by a consistent, optional separator.
_GROUPED_CARD = (
    r"(?<![0-9])(?:2[2-7]|[3-6][0-9])[0-9]{2}([ .-]?)"
    r"(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])"
)
_GROUPED_PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?|1[.-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
)
# Require one of these markers before matching. Most texts have none and are skipped in one scan.
_PREFILTER_SQL = (
    "rlike(text, '[0-9@]') OR contains(text, 'at]') OR contains(text, 'at)') "
    "OR contains(text, ' dot ')"
)
CANDIDATE_GENERATORS = (
    # Standard formats.
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rf"rlike(value, r'^({_OCTET}\.){{3}}{_OCTET}$')",
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _IS_CARD),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"
    ),
    # Higher-recall patterns: obfuscated and non-ASCII emails, IPv6, and numbers in local formats.
    CandidateGenerator(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?: ?[\[(]at[\])] ?| at | ?@ ?)"
        r"[\p{L}0-9-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\p{L}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<![0-9])(?:[0-9]{4}[ .-]?){3}[0-9]{1,7}+(?![0-9])"),
    CandidateGenerator("phone", r"(?<![\w+])[+(]?[0-9][ ().0-9/-]{5,17}[0-9](?![0-9])"),
    CandidateGenerator(
        "national_id", r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9-])"
    ),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    # Fixed-length groups, which do not consume an adjacent number. In a longer sequence of groups,
    # a card candidate is generated from each end.
    CandidateGenerator("card", _GROUPED_CARD),
    CandidateGenerator("card", _GROUPED_CARD + r"(?!\1[0-9]{4})"),
    CandidateGenerator(
        "phone", rf"(?<![\w+])(?<![0-9][.-]){_GROUPED_PHONE}(?![.-]?[0-9])"
    ),
)

# Preceding keywords that indicate a PII kind, or a non-PII number ("other").
CONTEXT_KEYWORDS = {
    "email": "email mail contact write",
    "ip": "ip host client login",
    "card": "card visa mastercard credit karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon teléfono téléphone",
    "national_id": "ssn social taxpayer passport",
    "iban": "iban bank transfer konto",
    "other": "order invoice isbn version build ticket tracking sku serial total page part",
}
_FORMAT_PATTERNS = (
    r"^\+",
    r"^0",
    r"^[3-6]",
    r"^[0-9]+$",
    r" ",
    r"-",
    r"\.",
    r"@",
    r"[\[(]at[\])]",
    r" dot ",
    r"::",
    r"^(\w{1,4}:){7}\w{1,4}$",
    f"^{_GROUPED_PHONE}$",
    f"^{_GROUPED_CARD}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^([0-9]{4}[ .-]){3}[0-9]{4}$",
    r"^(19|20)[0-9]{2}[ ./-]|[ ./-](19|20)[0-9]{2}$",
    r"(?i)[ .\])](com|org|net|edu|gov|info|[a-z]{2})$",
)
_DIGIT_COUNTS = (7, 9, 10, 13, 16, 20)


def candidates_sql() -> str:
    """Build SQL for all candidates in the SQL variable ``text``. Candidates may overlap."""
    return f"if({_PREFILTER_SQL}, concat({', '.join(map(_generator_candidates_sql, CANDIDATE_GENERATORS))}), array())"


def features_sql() -> str:
    """Build SQL that encodes the features of the SQL variable ``candidate`` as a bitmask."""
    digits_sql = _DIGITS.replace("value", "candidate.value")
    features = [
        *(f"candidate.kind = {kind_id}" for kind_id in range(len(KINDS))),
        *(f"rlike(candidate.value, r'{pattern}')" for pattern in _FORMAT_PATTERNS),
        *(f"length(digits) >= {count}" for count in _DIGIT_COUNTS),
        f"if(length(digits) BETWEEN 13 AND 19, {luhn_check_sql('digits')}, false)",
        *(
            rf"rlike(candidate.before, r'(?iU)\b({keywords.replace(' ', '|')})\b')"
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        r"rlike(candidate.before, r'[0-9][ .,/-]?\z')",
        r"rlike(candidate.before, r'[$€£#] ?\z')",
        r"rlike(candidate.after, r'^[ .,:/-]?[0-9]')",
        r"rlike(candidate.after, r'^ ?([%€]|(?i:km|kg|ms|usd|eur)\b)')",
    ]
    bitmask_sql = " | ".join(
        f"if({predicate}, {1 << bit}L, 0L)" for bit, predicate in enumerate(features)
    )
    return let_sql("digits", digits_sql, bitmask_sql)


def _generator_candidates_sql(generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidates.

    Offsets and context are derived from the gaps between matches to avoid rescanning the text.
    """
    pattern_sql = f"r'{generator.pattern}'"
    ends_sql = prefix_scan_sql(
        "transform(matches, (value, n) -> length(gaps[n]) + length(value))", "{} + {}"
    )
    structs_sql = f"""transform(matches, (value, n) -> named_struct(
        'start', ends[n] - length(value),
        'kind', {KINDS.index(generator.kind)},
        'end', ends[n],
        'certain', {generator.certain},
        'value', value,
        'before', substring(gaps[n], -{_CONTEXT_CHARS}),
        'after', substring(gaps[n + 1], 1, {_CONTEXT_CHARS})))"""
    spans_sql = let_sql(
        "gaps", f"split(text, {pattern_sql})", let_sql("ends", ends_sql, structs_sql)
    )
    matches_sql = f"regexp_extract_all(text, {pattern_sql}, 0)"
    return let_sql(
        "matches", matches_sql, f"if(size(matches) > 0, {spans_sql}, array())"
    )
