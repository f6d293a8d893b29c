"""Replace PII with keyed, format-preserving pseudonyms using native Spark expressions.

Each candidate is validated and then permuted within the valid values of its type: card numbers keep
their network and pass the Luhn check, and dates remain valid. For a given key, equal values map to
the same pseudonym in every document regardless of punctuation, and distinct values never collide.
No lookup table or shuffle is needed. Anyone with the key can reverse the mapping.
"""

import logging
import string
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    day,
    floor,
    forall,
    length,
    lit,
    lpad,
    month,
    overlay,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    when,
    year,
    zip_with,
)

from quietshelf.functions.control import first_match, let
from quietshelf.llm.feistel import Feistel
from quietshelf.llm.frames import with_struct_fields

log = logging.getLogger(__name__)

KEY_SETTING = "spark.quietshelf.pseudonym.secret"
_PUBLIC_FALLBACK_KEY = "a public key for trial runs"

# The years 1900 to 2099 span 17 * 4297 days; these factors size the two Feistel halves for dates.
_FIRST_DAY = date(1900, 1, 1)
_DAY_FACTORS = [17, 4297]

_ALPHANUMERIC = "[0-9A-Za-z]"
_SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)
_KEY_PREFIX = "AKIA|ASIA|gh[pousr]_"


def _interleave(separators: Column, items: Column) -> Column:
    """Concatenate separators and items alternately, starting with a separator."""
    return concat_ws(
        "", zip_with(separators, items, lambda sep, item: concat_ws("", sep, item))
    )


def _parts(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _replace_parts(
    value: Column, pattern: str, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the array of ``pattern`` matches, preserving the surrounding text."""
    return _interleave(split(value, pattern), let(_parts(value, pattern), transform))


def _permute_characters(cipher: Feistel, domain: str, characters: Column) -> Column:
    """Permute digits to digits and letters to letters; case is preserved but otherwise ignored."""
    alphabet = string.digits + string.ascii_lowercase
    values = F.transform(characters, lambda char: conv(char, 36, 10))
    lower_bounds = F.transform(
        characters, lambda char: when(char <= "9", 0).otherwise(10)
    )
    sizes = F.transform(characters, lambda char: when(char <= "9", 10).otherwise(26))

    def to_char(original: Column, value: Column) -> Column:
        cased_alphabet = when(original.between("A", "Z"), alphabet.upper()).otherwise(
            alphabet
        )
        return substring(cased_alphabet, value.cast("int") + 1, 1)

    return zip_with(
        characters, cipher.permute(domain, values, lower_bounds, sizes), to_char
    )


def _permute_match_group(
    cipher: Feistel, domain: str, value: Column, pattern: str
) -> Column:
    """Permute the characters in the second of the three capture groups of ``pattern``."""
    prefix, body, suffix = (
        regexp_extract(value, f"^{pattern}$", group) for group in (1, 2, 3)
    )
    permuted = _replace_parts(
        body, _ALPHANUMERIC, lambda chars: _permute_characters(cipher, domain, chars)
    )
    return concat(prefix, permuted, suffix)


def _permute_numbers(
    cipher: Feistel, domain: str, fields: Column, lower_bounds: Column, sizes: Column
) -> Column:
    """Permute an array of numeric strings, zero-padding each to its original width."""
    permuted = cipher.permute(domain, fields, lower_bounds, sizes).cast("array<string>")
    return zip_with(fields, permuted, lambda old, new: lpad(new, length(old), "0"))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (1 + pos % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        aggregate(
            F.transform(reverse(digits), weight_digit), lit(0), lambda a, b: a + b
        )
        % 10
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    def with_check_digit(digits: Column) -> Column:
        check_digit = (10 - _luhn_remainder(array_append(digits, "0"))) % 10
        return array_append(digits, check_digit.cast("string"))

    def permute_digits(digits: Column) -> Column:
        account = _permute_characters(
            cipher, "card", F.slice(digits, 2, size(digits) - 2)
        )
        return let(concat(F.slice(digits, 1, 1), account), with_check_digit)

    return when(
        _luhn_remainder(_parts(value, r"\d")) == 0,
        _replace_parts(value, r"\d", permute_digits),
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(value, "^(....)(.*)", "$2$1")
    return aggregate(_parts(rotated, _ALPHANUMERIC), lit(0), update_remainder)


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    def with_check_digits(iban: Column) -> Column:
        return overlay(
            iban, lpad((98 - _iban_remainder(iban)).cast("string"), 2, "0"), 3
        )

    permuted = _permute_match_group(
        cipher, "iban", overlay(value, lit("00"), 3), "(....)(.*)()"
    )
    return when(_iban_remainder(value) == 1, let(permuted, with_check_digits))


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an SSN. Area 666 is never issued, so 899 is mapped to it during permutation."""

    def permute_fields(fields: Column) -> Column:
        return _permute_numbers(
            cipher, "ssn", fields, lit([1, 1, 1]), lit([898, 99, 9999])
        )

    permuted = _replace_parts(
        regexp_replace(value, "^899", "666"), r"\d+", permute_fields
    )
    is_valid = ~value.rlike("^(000|666|9)|-00-|0000$")
    return when(is_valid, regexp_replace(permuted, "^666", "899"))


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    def permute_octets(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: lit([0, 10, 100])[length(octet) - 1]
        )
        sizes = F.transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
        return _permute_numbers(cipher, "ip", octets, lower_bounds, sizes)

    is_valid = forall(
        _parts(value, r"\d+"),
        lambda octet: (octet.cast("int") < 256) & ~octet.rlike("^0."),
    )
    return when(is_valid, _replace_parts(value, r"\d+", permute_octets))


def _pseudonymize_north_american_phone(value: Column, cipher: Feistel) -> Column:
    def permute_fields(fields: Column) -> Column:
        return _permute_numbers(
            cipher, "phone", fields, lit([200, 200, 0]), lit([800, 800, 10_000])
        )

    return _replace_parts(value, r"\d{4}$|[2-9]\d\d", permute_fields)


def _pseudonymize_international_phone(value: Column, cipher: Feistel) -> Column:
    """Permute all but the first three digits, preserving the country code."""
    return _permute_match_group(cipher, "phone", value, r"((?:\D*\d){3})(.*)()")


def _make_date_pseudonymizer(order: str) -> Callable[[Column, Feistel], Column]:
    """Return a pseudonymizer for dates with the given field order, such as ``"mdy"``."""

    def pseudonymize_date(value: Column, cipher: Feistel) -> Column:
        fields, (left_size, right_size) = _parts(value, r"\d+"), _DAY_FACTORS
        parsed_date = concat_ws(
            "-", *(fields[order.index(unit)] for unit in "ymd")
        ).try_cast("date")

        def format_date(halves: Column) -> Column:
            new_date = date_add(
                lit(_FIRST_DAY), (halves[0] * right_size + halves[1]).cast("int")
            )
            units = {"y": year(new_date), "m": month(new_date), "d": day(new_date)}
            field_format = when(length(value) >= 10, "%02d").otherwise("%d")
            new_fields = array(*(printf(field_format, units[unit]) for unit in order))
            return _interleave(split(value, r"\d+"), new_fields)

        def permute_day_offset(offset: Column) -> Column:
            halves = array(floor(offset / right_size), offset % right_size)
            halves = cipher.permute("date", halves, lit([0, 0]), lit(_DAY_FACTORS))
            return when(
                offset.between(0, left_size * right_size - 1), let(halves, format_date)
            )

        return let(date_diff(parsed_date, lit(_FIRST_DAY)), permute_day_offset)

    return pseudonymize_date


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    return _permute_match_group(cipher, "email", value, r"()(.*)(\.[^.]*)")


def _pseudonymize_credential(value: Column, cipher: Feistel) -> Column:
    return _permute_match_group(
        cipher, "credential", value, f"({_SECRET_LABEL}|{_KEY_PREFIX})(.*)()"
    )


class PiiType(NamedTuple):
    """A candidate regex and its pseudonymizer, which returns null for invalid candidates."""

    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


# If several patterns match at the same position, the first takes precedence.
PII_TYPES = (
    PiiType(
        r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        rf"{_SECRET_LABEL}(?=[\w+/-]{{0,40}}\d)[\w+/-]{{8,}}+", _pseudonymize_credential
    ),
    PiiType(rf"(?:{_KEY_PREFIX}){_ALPHANUMERIC}{{16,}}+", _pseudonymize_credential),
    PiiType(
        r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?", _pseudonymize_iban
    ),
    PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address),
    PiiType(
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1 ?[2-9]\d\d[2-9]\d{6}",
        _pseudonymize_north_american_phone,
    ),
    PiiType(
        r"\+[1-9](?:[ ()-]{0,2}\d){7,14}(?![./-]\d)", _pseudonymize_international_phone
    ),
    PiiType(r"\d{4}-\d\d-\d\dT?", _make_date_pseudonymizer("ymd")),
    PiiType(r"\d\d?/\d\d?/\d{4}", _make_date_pseudonymizer("mdy")),
    PiiType(r"\d\d?\.\d\d?\.\d{4}", _make_date_pseudonymizer("dmy")),
)

# Candidates must not be part of a longer word or number, but a date may be followed by a time.
_CANDIDATE_PATTERN = (
    f"(?<!{_ALPHANUMERIC})(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES)})"
    rf"(?:(?!{_ALPHANUMERIC})|(?<=-\d\dT))"
)


@lru_cache(maxsize=2)
def _build_rewrite_expr(key: str, inverse: bool) -> Column:
    """Build a struct of the new ``text`` and ``n_replaced``; cached as the expression is large."""
    text = col("text")
    cipher = Feistel(key, inverse)

    def pseudonymize_match(value: Column) -> Column:
        return first_match(
            (
                value.rlike(f"^(?:{pii_type.pattern})$"),
                pii_type.pseudonym(value, cipher),
            )
            for pii_type in PII_TYPES
        )

    def rewrite(matches: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            count = coalesce(size(array_compact(pseudonyms)), lit(0))
            values = zip_with(pseudonyms, matches, lambda new, old: coalesce(new, old))
            new_text = when(
                count > 0, _interleave(split(text, _CANDIDATE_PATTERN), values)
            ).otherwise(text)
            return struct(
                new_text.alias("text"), count.cast("long").alias("n_replaced")
            )

        return let(F.transform(matches, pseudonymize_match), build_result)

    return let(_parts(coalesce(text, lit("")), _CANDIDATE_PATTERN), rewrite)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``n_replaced``, the number of values replaced.

    Covers card numbers, IBANs, US social security numbers, IPv4 addresses, phone numbers, dates
    from 1900 to 2099, email addresses and credentials. Invalid candidates are left unchanged.

    Null and empty texts are preserved. Long texts are scanned in full, in linear time. If
    candidates overlap, the leftmost takes precedence. Duplicate rows produce identical output.
    """
    return with_struct_fields(docs, _build_rewrite_expr(key, inverse=False))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize``. Dates that had no leading zeros may be restored with them."""
    return with_struct_fields(docs, _build_rewrite_expr(key, inverse=True))


def get_session_key(spark: SparkSession) -> str:
    """Read the key from the ``KEY_SETTING`` Spark config, or warn and fall back to a public key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return _PUBLIC_FALLBACK_KEY
