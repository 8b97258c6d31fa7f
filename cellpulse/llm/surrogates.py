"""Column expressions that generate format-preserving surrogates for PII entities.

An entity is identified by a `kind` and a canonical `entity` string, which normalizes a mention's
spacing or case. Names use the kinds `female`, `male` and `unisex` for given names, and `surname`.
"""

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    decode,
    element_at,
    initcap,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cellpulse.llm import pii_patterns as patterns
from cellpulse.llm.frames import let

# Kinds whose mentions may contain arbitrary spaces and punctuation as separators.
_KINDS_WITH_SEPARATORS = ["card", "national_id", "phone", "world_phone", "iban"]
# Each format has a finite value space. After this many collisions, surrogates may exceed the format.
_FORMAT_PRESERVING_ATTEMPTS = 32
_ATTEMPTS_PER_NAME_LENGTH = 8


def canonicalize(kind: Column, value: Column) -> Column:
    """Normalize `value` to the canonical form shared by all mentions of the entity."""
    alphanumeric = regexp_replace(value, "[^A-Za-z0-9]", "")
    case_normalized = when(kind == "email", F.lower(value)).otherwise(value)
    return when(kind.isin(_KINDS_WITH_SEPARATORS), alphanumeric).otherwise(
        case_normalized
    )


def apply_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators or capitalization of the mention `value` to a canonical `surrogate`."""
    chars = split(surrogate, "")
    with_separators = zip_with(
        split(value, "[A-Za-z0-9]"), chars, lambda a, b: concat_ws("", a, b)
    )
    with_case = zip_with(
        split(value, ""),
        chars,
        lambda old, new: when(old != F.lower(old), upper(new)).otherwise(new),
    )
    formatted = (
        when(kind.isin(_KINDS_WITH_SEPARATORS), with_separators)
        .when(kind == "email", with_case)
        .otherwise(chars)
    )
    return array_join(formatted, "")


def keyed_seed(secret: bytes, message: Column) -> Column:
    """Return the HMAC-SHA256 of `message`, so testing a guess against a surrogate needs `secret`."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key)), digest), 256)
        )
    return digest


def candidate(secret: bytes, kind: Column, entity: Column, attempt: Column) -> Column:
    """Generate the candidate surrogate for `entity` at the given zero-based `attempt`."""
    padded = concat(
        entity, repeat(lit("0"), (attempt / _FORMAT_PRESERVING_ATTEMPTS).cast("int"))
    )
    extra_parts = (attempt / _ATTEMPTS_PER_NAME_LENGTH).cast("int")

    def generate_surrogate(seed: Column) -> Column:
        scrambled = _scramble(padded, seed)
        return (
            when(kind == "email", _surrogate_email(secret, entity, extra_parts, seed))
            .when(kind == "ip_address", _surrogate_ip_address(entity, attempt, seed))
            .when(
                kind == "card",
                let(scrambled, lambda digits: _surrogate_card(entity, digits)),
            )
            .when(
                kind == "iban",
                let(scrambled, lambda chars: _surrogate_iban(entity, chars)),
            )
            .when(kind == "surname", _surrogate_surname(entity, extra_parts, seed))
            .when(
                kind.isin(list(patterns.TITLES)),
                _surrogate_given_name(kind, entity, extra_parts, seed),
            )
            .otherwise(scrambled)
        )

    return let(
        keyed_seed(secret, concat_ws("|", kind, attempt, entity)), generate_surrogate
    )


def _random_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, position), lit(n_choices)).cast("int")


def _random_letter(letters: Column, seed: Column, position: Column) -> Column:
    return substring(letters, _random_index(seed, position, length(letters)) + 1, 1)


def _random_word(words: Column, seed: Column, position: Column) -> Column:
    return let(
        split(words, " "),
        lambda word_list: word_list[_random_index(seed, position, size(word_list))],
    )


def _select_by_script(text: Column, choices: Mapping[str, Column | str]) -> Column:
    """Return the entry in `choices` for the Unicode script of `text`'s first character, or null."""
    return coalesce(
        *(
            when(text.rlike(rf"\A\p{{Is{script}}}"), choice)
            for script, choice in choices.items()
        )
    )


def _concat_generated_parts(
    count: Column, generate_part: Callable[[Column], Column], separator: str = ""
) -> Column:
    return array_join(transform(sequence(lit(1), count), generate_part), separator)


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each digit and letter in `text` with a random one of the same class, script and case."""

    def replace_char(is_hex: Column, char: Column, position: Column) -> Column:
        lower = F.lower(char)
        alphabets = {
            script: when(lit(vowels).contains(lower), vowels).otherwise(consonants)
            for script, (consonants, vowels) in patterns.LETTERS.items()
        }
        alphabet = when(char.rlike(r"\p{N}"), "0123456789")
        alphabet = alphabet.when(is_hex & (char != ":"), "abcdef")
        alphabet_char = _random_letter(
            alphabet.otherwise(_select_by_script(char, alphabets)), seed, position
        )
        char_ranges = {
            script: lit(char_range)
            for script, char_range in patterns.LETTER_RANGES.items()
        }
        char_range = coalesce(
            _select_by_script(char, char_ranges), when(char.rlike(r"\p{L}"), "az")
        )
        fallback_char = let(
            char_range, lambda bounds: _random_char_in_range(bounds, seed, position)
        )
        return let(
            coalesce(alphabet_char, fallback_char, char),
            lambda new: when(char == lower, new).otherwise(upper(new)),
        )

    def replace_all_chars(is_hex: Column) -> Column:
        return array_join(
            transform(split(text, ""), lambda c, i: replace_char(is_hex, c, i)), ""
        )

    return let(text.rlike(r"\A(?=.{16}|.*:)[\p{XDigit}:]++\z"), replace_all_chars)


def _random_char_in_range(bounds: Column, seed: Column, position: Column) -> Column:
    """Return a random character between the two characters in `bounds`, inclusive."""
    first = F.ascii(bounds)
    last = F.ascii(substring(bounds, 2, 1))
    code_point = first + _random_index(seed, position, last - first + 1)
    return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")


def _surrogate_email(
    secret: bytes, address: Column, extra_digits: Column, seed: Column
) -> Column:
    """Generate an email address, mapping domains consistently and preserving the top-level domain."""
    mailbox = concat(substring_index(address, "@", 1), repeat(lit("0"), extra_digits))
    host = regexp_extract(address, r"@.*\.", 0)
    parts = zip_with(
        array(mailbox, host), array(seed, keyed_seed(secret, host)), _scramble
    )
    return concat(array_join(parts, ""), substring_index(address, ".", -1))


def _surrogate_ip_address(address: Column, attempt: Column, seed: Column) -> Column:
    """Generate an IP address, preserving octet digit counts until later attempts widen the range."""

    def replace_octet(octet: Column, position: Column) -> Column:
        min_value = element_at(lit([1, 10, 100]), length(octet))
        n_values = element_at(lit([9, 90, 155]), length(octet))
        fallback = _random_index(
            seed,
            position,
            256 * (1 + (attempt / _FORMAT_PRESERVING_ATTEMPTS / 2).cast("int")),
        )
        same_length = min_value + _random_index(seed, position, n_values)
        return when(attempt < _FORMAT_PRESERVING_ATTEMPTS, same_length).otherwise(
            fallback
        )

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return when(position % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, digit: acc + digit.cast("int"))


def _surrogate_card(number: Column, digits: Column) -> Column:
    """Generate a card number that preserves the original's first (network) digit and Luhn validity."""
    payload = concat(left(number, lit(1)), substring(digits, 3, length(digits)))
    check_digit = pmod(
        _luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _surrogate_iban(number: Column, chars: Column) -> Column:
    """Generate an IBAN with the same country code and recomputed check digits (ISO 7064, mod 97)."""
    country = left(number, lit(2))
    account = substring(chars, 5, length(chars))
    values = transform(
        split(concat(account, country, lit("00")), ""), lambda c: conv(c, 36, 10)
    )
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: concat(acc.cast("string"), value).cast("int") % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _lookup_word_list(
    word_lists: Mapping[tuple[str, str], str], name: Column, gender: Column
) -> Column:
    """Return the entry in `word_lists` for the script of `name` and the given `gender`."""
    script = _select_by_script(name, {script: script for script in patterns.LETTERS})
    entries = (
        lit(part)
        for key, words in word_lists.items()
        for part in (" ".join(key), words)
    )
    return create_map(*entries)[concat_ws(" ", script, gender)]


def _surrogate_given_name(
    gender: Column, name: Column, extra_names: Column, seed: Column
) -> Column:
    names = _lookup_word_list(patterns.GIVEN_NAMES, name, gender)
    return _concat_generated_parts(
        1 + extra_names, lambda position: _random_word(names, seed, position), "-"
    )


def _surrogate_surname(name: Column, extra_syllables: Column, seed: Column) -> Column:
    gender_by_script = {
        script: when(name.rlike(ending), "female").otherwise("male")
        for script, ending in patterns.FEMALE_SURNAME.items()
    }
    gender = coalesce(_select_by_script(name, gender_by_script), lit("unisex"))
    consonants, vowels = (
        _select_by_script(
            name, {script: letters[i] for script, letters in patterns.LETTERS.items()}
        )
        for i in (0, 1)
    )
    stem = _concat_generated_parts(
        2 + extra_syllables,
        lambda position: concat(
            _random_letter(consonants, seed, position),
            _random_letter(vowels, seed, -position),
        ),
    )
    ending = _random_word(
        _lookup_word_list(patterns.SURNAME_ENDINGS, name, gender), seed, lit(0)
    )
    return initcap(concat(stem, ending))
