"""Format-preserving pseudonyms for personal data and credentials.

A candidate is first validated: check digits, number ranges, the calendar. It is then replaced by
another valid value of its kind through a keyed permutation, so equal values get equal pseudonyms in
every document and different values of one format never do, with no table of originals and no
shuffle.
"""

import ipaddress
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import suppress
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from runledger.llm.dates import DATE_PATTERN, days_with_same_format, read, write
from runledger.llm.feistel import FeistelPermutation
from runledger.llm.frames import doc_id, valid_text
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The area, group and serial numbers that a US social security number can have.
SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)
# A character is replaced within its class; a to f stand apart so that hexadecimal stays so.
SYMBOLS = "!#$%&*?^~"
SECRET_CHAR_CLASSES = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
    SYMBOLS,
)
EMAIL_CHAR_CLASSES = (digits, ascii_lowercase)
# The countries whose IBANs end in a full group of four characters, by the number of groups.
FULL_GROUP_IBANS = {
    4: "BE",
    5: "AT|BA|EE|KZ|LT|LU|MN|XK",
    6: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    7: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    8: "LC",
}


def pseudonymise(docs: DataFrame, secret: bytes) -> DataFrame:
    """Per input row: ``doc_id``, the rewritten ``text``, ``n_replaced`` and ``n_<kind>`` counts.

    All other characters stay as they are, and so do candidates that fail validation. A null text
    stays null with zero counts. Rows are rewritten alone, so ids may be null or repeated.

    A credential of any length is replaced whole: up to its closing quote or the end of its line, or
    unquoted up to white space. Only its spaces and separating punctuation stay. A day gets the same
    pseudonym in every layout; 03/04/1990 is read with the month first.
    """
    found = docs.select(
        doc_id(), pseudonymise_column(valid_text(), secret).alias("found")
    )
    return found.select("doc_id", "found.*")


def restore(docs: DataFrame, secret: bytes) -> DataFrame:
    """Undo ``pseudonymise`` with its secret. IPv6 addresses return in their canonical spelling."""
    return docs.select(
        doc_id(),
        pseudonymise_column(valid_text(), secret, step=-1)["text"].alias("text"),
    )


def pseudonymise_column(text: Column, secret: bytes, step: int = 1) -> Column:
    """A struct of the ``text`` with pseudonyms, ``n_replaced`` and ``n_<kind>`` for each kind."""
    permutation = FeistelPermutation(secret, step)

    def rewrite_all(column: pa.Array) -> pa.Array:
        suspect = pc.match_substring_regex(column, _PREFILTER_PATTERN).fill_null(False)
        counts = [Counter() for _ in range(len(column))]
        changed = [
            _pseudonymise_text(column[row].as_py(), permutation, counts[row])
            for row in pc.indices_nonzero(suspect).to_pylist()
        ]
        fields = {
            "text": pc.replace_with_mask(
                column, suspect, pa.array(changed, column.type)
            ),
            "n_replaced": pa.array([found.total() for found in counts], pa.int64()),
        } | {
            f"n_{kind}": pa.array([found[kind] for found in counts], pa.int64())
            for kind in PII_KINDS
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = ", ".join(
        ["text string", *(f"n_{kind} long" for kind in ("replaced", *PII_KINDS))]
    )
    return arrow_udf(rewrite_all, schema)(text)


def _pseudonymise_text(
    text: str, permutation: FeistelPermutation, counts: Counter
) -> str:
    parts, copied, at = [], 0, 0
    while candidate := _CANDIDATE_PATTERN.search(text, at):
        at = candidate.start() + 1
        for kind, pattern, replace in _COMPILED_PII_RULES:
            match = pattern.match(text, candidate.start())
            if match and (
                pseudonym := replace(match[match.lastindex or 0], permutation)
            ):
                start, at = match.span(match.lastindex or 0)
                parts += text[copied:start], pseudonym
                copied = at
                counts[kind] += 1
                break
    return "".join([*parts, text[copied:]])


def _fill_template(layout: str, characters: Iterable[str], slot: str = "[0-9]") -> str:
    """The layout with its slots, in order, given to other characters."""
    supply = iter(characters)
    return re.sub(slot, lambda _: next(supply), layout)


def _permute_within_classes(
    value: str, classes: Iterable[str], domain: str, shuffle: FeistelPermutation
) -> str:
    class_of = {letter: group for group in classes for letter in group}
    class_of |= {
        letter: _unicode_char_class(letter) for letter in set(value) - class_of.keys()
    }
    return "".join(
        shuffle.choices(value, [class_of[letter] for letter in value], domain)
    )


def _unicode_char_class(letter: str) -> str:
    """Beyond ASCII, the letters or digits of the same kind in the same 128 code points."""
    if letter.isascii() or not letter.isalnum():
        return letter
    kind = (unicodedata.category(letter), _has_case_pair(letter))
    start = ord(letter) & -128
    block = map(chr, range(start, start + 128))
    return "".join(
        own for own in block if (unicodedata.category(own), _has_case_pair(own)) == kind
    )


def _has_case_pair(letter: str) -> bool:
    """Whether a letter can change its case and change back, within its 128 code points."""
    twin = letter.swapcase()
    return (
        len(twin) == 1
        and twin.swapcase() == letter != twin
        and ord(twin) ^ ord(letter) < 128
    )


def _pseudonymise_email(value: str, shuffle: FeistelPermutation) -> str:
    name, dot, top_level = value.rpartition(".")
    folded = "".join(
        letter.lower() if _has_case_pair(letter) else letter for letter in name
    )
    image = _permute_within_classes(folded, EMAIL_CHAR_CLASSES, "email", shuffle)
    cased = (
        new if old == low else new.upper() for old, low, new in zip(name, folded, image)
    )
    return "".join([*cased, dot, top_level])


def _pseudonymise_secret(value: str, shuffle: FeistelPermutation) -> str | None:
    image = _permute_within_classes(value, SECRET_CHAR_CLASSES, "secret", shuffle)
    return image if image != value else None


def _luhn_check_digit(payload: str) -> str:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled + sum(map(int, payload[-2::-2]))) % 10)


def _pseudonymise_card(value: str, shuffle: FeistelPermutation) -> str | None:
    number = re.sub("[ -]", "", value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_within_classes(
        number[1:-1], [digits], "card", shuffle
    )
    return _fill_template(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(letter, 36)) for letter in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymise_iban(value: str, shuffle: FeistelPermutation) -> str | None:
    country = value[:2]
    check = value[2:4]
    account = value[4:].replace(" ", "")
    if len(account) < 11 or _iban_check_digits(country, account) != check:
        return None
    image = _permute_within_classes(
        account, (digits, ascii_uppercase), f"iban {country}", shuffle
    )
    return _fill_template(
        value, country + _iban_check_digits(country, image) + image, "[^ ]"
    )


def _pseudonymise_ssn(value: str, shuffle: FeistelPermutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in allowed for part, allowed in zip(parts, SSN_PART_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(*shuffle.choices(parts, SSN_PART_RANGES, "ssn"))


def _pseudonymise_north_american_phone(value: str, shuffle: FeistelPermutation) -> str:
    """No real area code or exchange starts with 0 or 1, so those that do keep to themselves."""
    number = re.findall("[0-9]", value)
    options = [digits] * 10
    for place in (0, 3):
        options[place] = digits[:2] if number[place] in digits[:2] else digits[2:]
    return _fill_template(value, shuffle.choices(number, options, "phone"))


def _pseudonymise_international_phone(value: str, shuffle: FeistelPermutation) -> str:
    number = re.sub("[^0-9]", "", value)
    if number[0] == "1" and len(number) == 11:
        return value[:2] + _pseudonymise_north_american_phone(value[2:], shuffle)
    return _fill_template(
        value,
        number[:2] + _permute_within_classes(number[2:], [digits], number[:2], shuffle),
    )


def _pseudonymise_ip_address(value: str, shuffle: FeistelPermutation) -> str | None:
    with suppress(ValueError):
        address = ipaddress.ip_address(value)
        return str(
            type(address)(shuffle.number(int(address), 2**address.max_prefixlen, "ip"))
        )
    return None


def _pseudonymise_date(value: str, shuffle: FeistelPermutation) -> str | None:
    if not (found := read(value)):
        return None
    layout, day = found
    days = days_with_same_format(day)
    return write(
        layout,
        days[shuffle.number(bisect_left(days, day), len(days), f"day {days[0]}")],
    )


# The letters of the Latin, Greek, Cyrillic and Armenian scripts beyond ASCII.
_CASED_LETTERS = "À-ÖØ-öø-ɏΆΈ-ϿЀ-ԯԱ-Ֆա-ևḀ-ỿ"
# Other scripts may run on without spaces, so they count only where no such mailbox follows them.
_EMAIL_LOCAL_PART = rf"(?:(?<![{_CASED_LETTERS}.%+-])[\w{_CASED_LETTERS}.%+-]++|(?u:(?<!\w)[^\W{_CASED_LETTERS}0-z]++))"
_EMAIL_DOMAIN = rf"(?u:[\w-]++\.)+(?:[A-Za-z]{{2,}}+|[{_CASED_LETTERS}]{{2,}}+)(?!\w)"
# What credentials are called. The last two are everyday words as well.
_KEY_NAME = r"(?i:pass(?:word|wd|phrase)|(?:api|access|secret|private)[_-]?key)"
_SECRET_NAME = rf"\w*?(?:{_KEY_NAME}|(?i:secret|token))"
_UNQUOTED_VALUE = rf"((?:[^\s\"']|[\"'](?=[\w{SYMBOLS}]))++)"
_SECRET_PATTERNS = (
    r"(?:AKIA|ASIA)([A-Z0-9]{16})\b",
    r"(?:gh[pousr]_|xox[abprs]-|sk_live_)([\w-]{20,}+)",
    r"(?<!-)eyJ([\w-]{8,}+(?:\.[\w-]++){2,}+)",
    r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----((?:[^-]|-(?!-))++)(?=-----END)",
    r"[a-z][a-z0-9]*+://[^\s/:@]*+:([^\s/]+)@",
    rf"(?i:authorization[\"']? ?[:=] ?[\"']?(?:basic|bearer|token)) {_UNQUOTED_VALUE}",
    rf"Bearer (?=[\w.+/=-]{{20}}){_UNQUOTED_VALUE}",
    *(
        rf"{_SECRET_NAME}[\"']?[ \t]*+[=:][ \t]*+{mark}(?:{mark * 2})?((?:[^{mark}\\\n]|\\.?)++)"
        for mark in "\"'"
    ),
    rf"{_SECRET_NAME}(?:=(?!=)| ++= *+(?=\S{{6}})|: (?=\S{{6}})(?=\S*\d)){_UNQUOTED_VALUE}",
    rf"\w*?{_KEY_NAME}: ?(?=\S{{6}}){_UNQUOTED_VALUE}",
)
_NUMBER_BOUNDARY = r"(?!\w|[.-]\d)"
# Kind, pattern and replacement, in order of precedence. A group narrows what is replaced.
_PII_RULES: list[tuple[str, str, Callable[[str, FeistelPermutation], str | None]]] = [
    ("email", f"{_EMAIL_LOCAL_PART}@{_EMAIL_DOMAIN}", _pseudonymise_email),
    *(("secret", shape, _pseudonymise_secret) for shape in _SECRET_PATTERNS),
    # Only their length tells these from an IBAN that goes on with the next word in capitals.
    *(
        (
            "iban",
            rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{groups - 1}}}\b",
            _pseudonymise_iban,
        )
        for groups, countries in FULL_GROUP_IBANS.items()
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _pseudonymise_iban,
    ),
    (
        "card",
        rf"[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_NUMBER_BOUNDARY}",
        _pseudonymise_card,
    ),
    ("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_BOUNDARY}", _pseudonymise_ssn),
    ("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _pseudonymise_ip_address),
    (
        "ip_address",
        r"(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _pseudonymise_ip_address,
    ),
    (
        "phone",
        rf"\+1[ .-]?(\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}){_NUMBER_BOUNDARY}",
        _pseudonymise_north_american_phone,
    ),
    (
        "phone",
        rf"(?:1-)?(\([2-9]\d\d\) ?\d{{3}}[ .-]\d{{4}}|[2-9]\d\d[ .-]\d{{3}}[ .-]\d{{4}}){_NUMBER_BOUNDARY}",
        _pseudonymise_north_american_phone,
    ),
    (
        "phone",
        rf"\+[1-9](?:\d{{0,2}} ?\(\d{{1,4}}\)(?:[ -]?\d){{5,11}}|(?:[ -]?\d){{7,14}}){_NUMBER_BOUNDARY}",
        _pseudonymise_international_phone,
    ),
    ("date", DATE_PATTERN, _pseudonymise_date),
]
PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PII_RULES))
_COMPILED_PII_RULES = [
    (kind, re.compile(shape, re.ASCII), replace) for kind, shape, replace in _PII_RULES
]
_CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?<!\d\.)(?:" + "|".join(shape for _, shape, _ in _PII_RULES) + ")",
    re.ASCII,
)
# Every shape holds one of these, so a text without any is passed over.
_PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA|xox|eyJ|Bearer|PRIVATE KEY"
