"""Detection, validation and format-preserving pseudonymization of personal identifiers.

Each format has a replacer that maps the matched text to its identifier type and pseudonym, or to
``None`` if the value is invalid. A pseudonym is always a valid value of the same type.
"""

import re
import unicodedata
from datetime import date, timedelta

from tillhouse.llm.feistel import FeistelPermutation

Replacement = tuple[str, str] | None

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Valid area, group and serial values of a social security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_CARD_DIGITS = 16
_UNICODE_BLOCK_SIZE = 128


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _substitute_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 for a valid IBAN."""
    return (
        int(
            "".join(str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4])
        )
        % 97
    )


def _replace_card(text: str, permute: FeistelPermutation) -> Replacement:
    """Pseudonymize a card number, preserving its Luhn remainder.

    A 16-digit value that fails the Luhn check is an account number or a mistyped card number, so
    it gets a pseudonym that also fails the check.
    """
    digits = _extract_digits(text)
    remainder = luhn_remainder(digits)
    if remainder and len(digits) != _CARD_DIGITS:
        return None
    payload = permute.digits(digits[:-1], f"card {remainder}")
    check_digit = (remainder - luhn_remainder(payload + "0")) % 10
    return "account" if remainder else "card", _substitute_digits(
        text, f"{payload}{check_digit}"
    )


def _replace_iban(text: str, permute: FeistelPermutation) -> Replacement:
    country, account = text[:2], text[4:]
    if (
        iban_remainder(text) != 1
        or not "02" <= text[2:4] <= "98"
        or not _extract_digits(account)
    ):
        return None
    account = _substitute_digits(
        account, permute.digits(_extract_digits(account), f"iban {country}")
    )
    return (
        "iban",
        f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}",
    )


def _replace_ssn(text: str, permute: FeistelPermutation) -> Replacement:
    fields = [int(field) for field in text.split("-")]
    if any(
        field not in allowed for field, allowed in zip(fields, _SSN_FIELDS, strict=True)
    ):
        return None
    return "ssn", "{:03}-{:02}-{:04}".format(
        *permute.fields(fields, _SSN_FIELDS, "ssn")
    )


def _replace_ipv4(text: str, permute: FeistelPermutation) -> Replacement:
    parts = text.split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, ranges, strict=True)):
        return None
    return "ipv4", ".".join(map(str, permute.fields(octets, ranges, "ipv4")))


def _replace_phone(text: str, permute: FeistelPermutation) -> Replacement:
    """Pseudonymize a phone number, preserving its international prefix.

    The prefix is the North American country code 1, or the first two digits of any other
    international number.
    """
    digits = _extract_digits(text)
    prefix_len = (1 if digits[0] == "1" else 2) if text[0] == "+" else len(digits) - 10
    return "phone", _substitute_digits(
        text, digits[:prefix_len] + permute.digits(digits[prefix_len:], "phone")
    )


def _try_make_date(year: int, month: int, day: int) -> date | None:
    try:
        date_value = date(year, month, day)
    except ValueError:
        return None
    return date_value if _FIRST_DAY <= date_value <= _LAST_DAY else None


def _permute_date(date_value: date, permute: FeistelPermutation) -> date:
    num_days = (_LAST_DAY - _FIRST_DAY).days + 1
    return _FIRST_DAY + timedelta(
        permute.number((date_value - _FIRST_DAY).days, num_days, "date")
    )


def _replace_numeric_date(text: str, permute: FeistelPermutation) -> Replacement:
    """Pseudonymize a numeric date, trying year-first, day-first and month-first order in turn.

    An unambiguously month-first date maps to another unambiguously month-first date.
    """
    parts = re.split("[-./]", text)
    separator = re.search("[-./]", text)[0]
    first, second, third = map(int, parts)
    if date_value := _try_make_date(first, second, third):
        fields = _permute_date(date_value, permute).timetuple()[:3]
    elif date_value := _try_make_date(third, second, first):
        fields = _permute_date(date_value, permute).timetuple()[2::-1]
    elif date_value := _try_make_date(third, first, second):
        date_value = _permute_date(date_value, permute)
        while date_value.day <= len(_MONTHS):
            date_value = _permute_date(date_value, permute)
        fields = date_value.month, date_value.day, date_value.year
    else:
        return None
    return "date", separator.join(
        str(field).zfill(min(map(len, parts))) for field in fields
    )


def _replace_written_date(text: str, permute: FeistelPermutation) -> Replacement:
    month = re.search("[A-Za-z]+", text)[0]
    day_of_month, year = map(int, re.findall("[0-9]+", text))
    date_value = _try_make_date(year, _MONTHS.index(month) + 1, day_of_month)
    if date_value is None:
        return None
    date_value = _permute_date(date_value, permute)
    template = re.sub("[0-9]+", "{}", text).replace(
        month, _MONTHS[date_value.month - 1]
    )
    return "date", template.format(date_value.day, date_value.year)


def _substitution_alphabet(char: str) -> str:
    """Return the valid substitutes for ``char``: those in the same Unicode block and category.

    A non-alphanumeric character maps only to itself.
    """
    if not char.isalnum():
        return char
    block_start = ord(char) - ord(char) % _UNICODE_BLOCK_SIZE
    category = unicodedata.category(char)
    block = map(chr, range(block_start, block_start + _UNICODE_BLOCK_SIZE))
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _replace_email(text: str, permute: FeistelPermutation) -> Replacement:
    local_part, domain = text.split("@")
    chars = permute.fields(
        local_part,
        [_substitution_alphabet(char) for char in local_part],
        f"email {domain.lower()}",
    )
    return "email", f"{''.join(chars)}@{domain}"


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` to match in ASCII mode, but not inside a word or a longer dotted number."""
    return rf"(?a:(?<![^\W_])(?<!\d\.)(?:{pattern})(?![^\W_]|\.\d))"


_MONTH_PATTERN = "|".join(_MONTHS)
# If several formats match at the same position, the first one listed takes precedence.
_NUMBER_FORMATS = (
    (r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?", _replace_iban),
    (r"\d{1,3}(?:\.\d{1,3}){3}", _replace_ipv4),
    (r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _replace_card),
    (r"\d{3}-\d\d-\d{4}", _replace_ssn),
    (r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", _replace_phone),
    (r"\+\d(?:\)?[ -]?\(?\d){7,14}", _replace_phone),
    (r"\d{4}[-./]\d\d?[-./]\d\d?|\d\d?[-./]\d\d?[-./]\d{4}", _replace_numeric_date),
    (
        rf"\d\d? (?:{_MONTH_PATTERN}) \d{{4}}|(?:{_MONTH_PATTERN}) \d\d?,? \d{{4}}",
        _replace_written_date,
    ),
)
_EMAIL_PATTERN = r"[\w.%+-]{1,64}+@[\w-]++(?:\.[\w-]++)+"
_TIMESTAMP_DATE_PATTERN = r"(?a:(?<!\w)\d{4}-\d\d-\d\d(?=T\d\d))"
_NUMBER_PATTERN = _with_number_boundaries(
    "|".join(f"({pattern})" for pattern, _ in _NUMBER_FORMATS)
)

# One capture group per format, in the same order as _REPLACERS.
CANDIDATE_PATTERN = re.compile(
    f"({_EMAIL_PATTERN})|(?=[0-9A-Z+(])(?:({_TIMESTAMP_DATE_PATTERN})|{_NUMBER_PATTERN})"
)
_REPLACERS = (
    _replace_email,
    _replace_numeric_date,
    *(replacer for _, replacer in _NUMBER_FORMATS),
)


def get_replacement(candidate: re.Match, permute: FeistelPermutation) -> Replacement:
    """Return the type and pseudonym of a :data:`CANDIDATE_PATTERN` match; ``None`` if invalid."""
    return _REPLACERS[candidate.lastindex - 1](candidate[0], permute)
