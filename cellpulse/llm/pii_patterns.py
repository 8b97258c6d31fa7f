"""Java regular expressions for detecting PII, and lookup data for generating surrogates."""

from typing import NamedTuple


class IdentifierFormat(NamedTuple):
    """An identifier pattern. The `lead` prefix, e.g. a country code or field name, is preserved."""

    value: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_DOMAIN = r"(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,24}"
_HEXTET = r"\p{XDigit}{1,4}"
_END = r"(?![A-Za-z0-9])"

# If several formats match, the first takes precedence.
FORMATS = {
    "email": IdentifierFormat(rf"(?<!{_MAILBOX}){_MAILBOX}++@{_DOMAIN}"),
    "ip_address": IdentifierFormat(
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d){_END}"
    ),
    "network_address": IdentifierFormat(
        rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{3,5}}|(?:{_HEXTET}:){{0,4}}:(?:{_HEXTET}:){{0,4}})"
        rf"{_HEXTET}{_END}"
    ),
    "card": IdentifierFormat(
        rf"(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_END}"
    ),
    "national_id": IdentifierFormat(rf"\d{{3}}-\d\d-\d{{4}}{_END}"),
    "phone": IdentifierFormat(
        rf"(?:\(\d{{3}}\)[ .-]?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}{_END}",
        lead=r"(?:\+?1[ .-]?)?",
    ),
    "world_phone": IdentifierFormat(
        rf"(?:\(\d{{1,4}}\) ?)?\d(?:[ -]?\d){{6,11}}{_END}",
        lead=r"\+(?:\d{1,3}[ -]|[17]|\d\d)",
    ),
    "iban": IdentifierFormat(
        rf"[A-Z]{{2}}\d\d ?[A-Z0-9]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_END}",
    ),
    "access_key": IdentifierFormat(rf"[A-Z0-9]{{16}}{_END}", lead=r"A[KS]IA"),
    "api_token": IdentifierFormat(
        r"[A-Za-z0-9]{20,}+", lead=r"(?:gh[opsu]_|hf_|sk-|sk_live_)"
    ),
    "secret": IdentifierFormat(
        r"(?=[\w+/-]{0,63}\d)[\w+/-]{8,}+",
        lead=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?""",
    ),
}

# Common given names by script and gender, used both for detection and as surrogates.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma "
    "Fatima Isabel Jane Jennifer Julia Laura Lucía Margaret Maria Marie Mary Olivia Sarah Sophie",
    (
        "Latin",
        "male",
    ): "Ahmed Carlos Charles Daniel David François George Hans Jacques James "
    "Javier John José Joseph Klaus Luis Michael Paul Peter Pierre Richard Robert Thomas William",
    ("Latin", "unisex"): "Alex Charlie Dominique Jamie Kim Morgan Robin Sam",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Пётр Сергей",
    ("Cyrillic", "unisex"): "Валя Женя Саша Слава",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κώστας Νικόλαος Πέτρος",
    ("Greek", "unisex"): "Άλεξ Νίκι Σάσα",
}

# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа Κυρία",
    "male": "Herr Monsieur Mr Señor Sir Sr Господин Κύριος",
    "unisex": "Dr Prof Доктор",
}

# Suffixes appended to generated syllables to form synthetic surnames, by script and gender.
SURNAME_ENDINGS = {
    ("Latin", "unisex"): "berg ford ley man ner ris son ton",
    ("Cyrillic", "female"): "кова лева нина рова",
    ("Cyrillic", "male"): "ков лев нин ров",
    ("Greek", "female"): "λάκη νίδου πούλου",
    ("Greek", "male"): "λάκης νίδης πουλος",
}
# Patterns that detect feminine surnames, for scripts with gendered surname endings.
FEMALE_SURNAME = {"Cyrillic": r"[ая]\z", "Greek": r"[^ς]\z"}

# The (consonants, vowels) used to generate surrogates in each script.
LETTERS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου"),
}
# First and last code points of a range of common letters in each caseless script.
LETTER_RANGES = {
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Han": "一龥",
    "Hangul": "가힣",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Thai": "กฮ",
}


def build_alternation(*word_lists: str) -> str:
    """Build a regex alternation that matches any word in the space-separated lists."""
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


# PII never starts mid-word or with a plain lowercase word that is not a field name. Rejecting those
# positions first avoids evaluating the format patterns on most of the text.
_START = r"(?<![A-Za-z0-9])(?!\p{Ll}{0,24}+[.,]?+[ \n][^=:])"
_CASED = "".join(rf"\p{{Is{script}}}" for script in LETTERS)
NAME = (
    rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}])[{_CASED}](?:['’]\p{{Lu}})?\p{{Ll}}[\p{{L}}\p{{M}}]*+"
    r"(?:-\p{Lu}[\p{L}\p{M}]++)?+"
)
TITLE = rf"{build_alternation(*TITLES.values())}\.?"
PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<![\p{{L}}\p{{M}}])"
    rf"(?:{TITLE}|{build_alternation(*GIVEN_NAMES.values())})(?: {NAME}){{1,2}}"
)
_IDENTIFIER = "|".join(fmt.lead + fmt.value for fmt in FORMATS.values())

IDENTIFIERS = f"{_START}(?:{_IDENTIFIER})"
IDENTIFIERS_AND_NAMES = f"{_START}(?:{_IDENTIFIER}|{NAME})"
ANY_PII = f"{_START}(?:{_IDENTIFIER}|{PERSON})"
