"""Normalize personal names for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    substring_index,
    translate,
    trim,
    upper,
)

from quietshelf.functions.text import reread_as_utf8

_GENERATION_SUFFIX = "(?:JR|SR|II|III|IV)"

# ASCII transliterations of uppercase letters: Russian and Ukrainian as romanized in English
# books, Greek per ELOT 743, and Latin letters that have no Unicode decomposition.
_CYRILLIC = """А:A Б:B В:V Г:G Д:D Е:E Ё:E Ж:ZH З:Z И:I Й:Y К:K Л:L М:M Н:N О:O П:P Р:R С:S Т:T У:U
    Ф:F Х:KH Ц:TS Ч:CH Ш:SH Щ:SHCH Ъ: Ы:Y Ь: Э:E Ю:YU Я:YA Ґ:G Є:YE І:I Ї:YI"""
_GREEK = """Α:A Β:V Γ:G Δ:D Ε:E Ζ:Z Η:I Θ:TH Ι:I Κ:K Λ:L Μ:M Ν:N Ξ:X Ο:O Π:P Ρ:R Σ:S Τ:T Υ:Y Φ:F
    Χ:CH Ψ:PS Ω:O Ά:A Έ:E Ή:I Ί:I Ό:O Ύ:Y Ώ:O Ϊ:I Ϋ:Y ΟΥ:OU ΟΎ:OU"""
_STROKED = "Đ:D Ħ:H Ł:L Ø:O"
_ACCENTED = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if "A" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "Z"
}
_TRANSLITERATIONS = (
    dict(pair.split(":") for pair in f"{_CYRILLIC} {_GREEK} {_STROKED}".split())
    | _ACCENTED
)
_SINGLE_CHAR_TRANSLITERATIONS = {
    letter: latin for letter, latin in _TRANSLITERATIONS.items() if len(latin) == 1
}


def name_key(spelling: Column) -> Column:
    """Plain capitals, given name first: ``'Müller, Ann-Kay, Jr.'`` gives ``'ANN KAY MULLER JR'``.

    Letters of other scripts stay as they are. A spelling without letters or digits gives null.
    """
    text = upper(coalesce(reread_as_utf8(spelling), spelling))
    for letters, latin in _TRANSLITERATIONS.items():
        if letters not in _SINGLE_CHAR_TRANSLITERATIONS:
            text = replace(text, lit(letters), lit(latin))
    text = translate(
        text,
        "".join(_SINGLE_CHAR_TRANSLITERATIONS),
        "".join(_SINGLE_CHAR_TRANSLITERATIONS.values()),
    )
    surname_first_pattern = rf"\A([^,]++),(?!\s*+{_GENERATION_SUFFIX}\b)([^,]++)"
    text = regexp_replace(text, surname_first_pattern, "$2 $1")
    return nullif(trim(regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")), lit(""))


def is_latin(key: Column) -> Column:
    """Check whether a name key contains only A-Z, digits and spaces."""
    return key.rlike(r"\A[A-Z0-9 ]*+\z")


def is_abbreviated(key: Column) -> Column:
    """Check whether the first name in a name key is a single initial."""
    return key.rlike(r"\A[A-Z] ")


def strip_generation_suffix(key: Column) -> Column:
    """Remove a trailing JR, SR, II, III or IV from a name key."""
    return regexp_replace(key, rf" {_GENERATION_SUFFIX}\z", "")


def short_form(key: Column) -> Column:
    """First initial and surname of a name key: ``'ANN KAY MULLER JR'`` gives ``'A MULLER'``."""
    surname = substring_index(strip_generation_suffix(key), " ", -1)
    return concat(substring(key, 1, 1), lit(" "), surname)


def to_initials_form(key: Column) -> Column:
    """All initials and the surname: ``'ANN KAY MULLER JR'`` gives ``'A K MULLER'``."""
    return regexp_replace(strip_generation_suffix(key), r"\G(\S)\S*+ ", "$1 ")


def sort_name_tokens(key: Column) -> Column:
    """Sort the tokens of a name key alphabetically."""
    return array_join(sort_array(split(key, " ")), " ")
