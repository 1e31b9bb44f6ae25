"""Column expressions that extract candidate PII spans from text, and the labelers that vote on each span.

Patterns use possessive quantifiers and only match at the start of a character run, so long texts are scanned in
linear time without overflowing the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    floor,
    forall,
    get,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from broadsheet.llm.frames import let

CONTEXT_CHARS = 40

# PII kinds with a validation check. Matches that pass are always reported.
VALIDATED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# PII kinds that cannot be confirmed by format alone and are left to the classifier.
HEURISTIC_PATTERNS = {
    "local_phone": r"[(0-9](?<![\w+.-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "id_number": r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "address": r"[0-9](?<!\w.)[0-9]{0,4}(?: [A-Z][a-z]++){2,4}",
    "secret": r"(?<![\w-])(?=[\w-]{12})[A-Za-z_-]*+[0-9][\w-]*+",
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Mr|Mrs|Ms|Dr|Contact) \p{Lu}\p{Ll}++",
}
PATTERNS = VALIDATED_PATTERNS | HEURISTIC_PATTERNS
KINDS = list(PATTERNS)

# Standard formats for heuristic kinds. A match gets a positive vote from the regex labeler.
STRICT_FORMAT_PATTERNS = {
    "local_phone": r"^(?:\([2-9]\d\d\) |[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}$",
    "id_number": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "secret": r"^(?=.*[A-Za-z])(?=(?:\D*+\d){3}).{16,}$",
}
# Gazetteers: common top-level domains, card issuers, calling codes, street types, key prefixes and given names.
KNOWN_VALUE_PATTERNS = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|de|es|fr|uk)$",
    "card": r"^(?=(?:\D?\d){15,16}$)(?:4|5[1-5]|3[47]|6011)",
    "phone": r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    "address": r" (?:Avenue|Boulevard|Court|Drive|Lane|Place|Road|Square|Street|Way)\b",
    "secret": r"^(?:AIza|AKIA|ghp_|glpat-|sk[_-]|xox[abp]-)",
    "name": (
        r"^(?:Ahmed|Alice|Anna|Carlos|Carmen|David|Elizabeth|Emma|Fatima|Hans|James|Jane|Jean|John|José|Juan|Laura"
        r"|Maria|Marie|Mary|Michael|Mohammed|Peter|Pierre|Priya|Robert|Sarah|Sophie|Thomas|Wei|William) "
    ),
}
# Non-identifying values: loopback and private networks, toll-free numbers, placeholders, places and organisations.
NON_PII_VALUE_PATTERNS = {
    "ip": r"^(?:0|10|127|192\.168|255)\.",
    "local_phone": r"^\(?8(?:00|33|44|55|66|77|88)",
    "secret": r"(?i)example|changeme|placeholder|xxxx|^[\d_-]+$",
    "name": r"^(?:East|Los|New|North|San|South|The|United|West) | (?:Bank|City|Company|Road|Street|University)$",
}
# Keywords shortly before a span that indicate either a PII kind or a non-personal reference number.
PHONE_KEYWORDS = "call|fax|mobile|phone|tel|telefon|telephone"
CONTEXT_KEYWORDS = {
    "email": "contact|e-?mail|mailto|write",
    "ip": "address|client|host|ip|login",
    "card": "amex|card|credit|mastercard|visa",
    "phone": PHONE_KEYWORDS,
    "local_phone": PHONE_KEYWORDS,
    "id_number": "social security|ssn|taxpayer",
    "address": "address|deliver|lives?|resides?",
    "secret": "apikey|bearer|key|passwd|password|pwd|secret|token",
    "name": "contact|dear|dr|mrs?|ms|name|patient|signed",
}
NON_PII_KEYWORDS = "build|checksum|commit|invoice|isbn|md5|order|part|release|serial|sha[0-9]*|sku|version"


def find_candidate_spans(text: Column) -> Column:
    """Return all matches as structs of ``kind``, ``start``, ``end``, ``is_valid``, three ``votes`` and ``traits``.

    Matches are leftmost and non-overlapping within a kind, ordered by kind, then start. Offsets are in code points.
    A vote is 1 for PII, -1 for non-PII and 0 to abstain.
    """
    return transform(concat(*(_matches(text, kind) for kind in KINDS)), _label_match)


def _matches(text: Column, kind: str) -> Column:
    def build_spans(values: Column, gaps: Column) -> Column:
        ends = _running_sum(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(split(text, PATTERNS[kind]), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(PATTERNS[kind]), 0), build_spans_or_empty)


def _running_sum(numbers: Column) -> Column:
    """Compute prefix sums with an O(n log n) Hillis-Steele scan. Appending them one at a time would be quadratic."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        rounds = sequence(lit(0), floor(log2(size(values))))
        return aggregate(
            transform(rounds, lambda power: F.pow(2.0, power).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def _label_match(match: Column) -> Column:
    kind = match["kind"]
    value = match["value"]
    context = lower(match["before"])

    def matches(patterns: dict[str, str], text: Column) -> Column:
        cases = [
            when(kind == name, text.rlike(pattern))
            for name, pattern in patterns.items()
        ]
        return coalesce(*cases, lit(False))

    def build_labelled_span(is_valid: Column) -> Column:
        votes = array(
            _vote(
                is_valid | matches(STRICT_FORMAT_PATTERNS, value),
                kind.isin(*VALIDATED_PATTERNS, *STRICT_FORMAT_PATTERNS),
            ),
            _vote(
                matches(KNOWN_VALUE_PATTERNS, value),
                matches(NON_PII_VALUE_PATTERNS, value),
            ),
            _vote(
                matches(
                    {
                        name: _build_context_pattern(words)
                        for name, words in CONTEXT_KEYWORDS.items()
                    },
                    context,
                ),
                context.rlike(_build_context_pattern(NON_PII_KEYWORDS)),
            ),
        )
        # Binary features: the value is long, contains separators, or is assigned to a field.
        traits = array(
            length(value) >= 12,
            value.rlike("[ .-]"),
            context.rlike(r"""[:=]\s*["']?\z"""),
        )
        span_fields = [match[name].alias(name) for name in ("kind", "start", "end")]
        return struct(
            *span_fields,
            is_valid.alias("is_valid"),
            votes.alias("votes"),
            traits.alias("traits"),
        )

    return let(_is_valid(kind, value), build_labelled_span)


def _build_context_pattern(keywords: str) -> str:
    """Build a regex matching a keyword followed by at most two words before the span."""
    return rf"(?<![a-z])(?:{keywords})(?![a-z])(?:\W++\w++){{0,2}}\W*+\z"


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_positive, 1).when(is_negative, -1).otherwise(0)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octets_valid = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "email", True)
        .when(kind == "ip", octets_valid)
        .when((kind == "card") & length(digits).between(13, 19), _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(False)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    scaled = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = aggregate(
        scaled, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return checksum % 10 == 0
