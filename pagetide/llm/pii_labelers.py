"""PII kinds, each with a candidate pattern and three weak labelers that vote on its candidates.

A labeler returns 1 for PII, -1 for not PII, or 0 to abstain. The *pattern* labeler validates a candidate's format
and check digits, the *gazetteer* looks up its parts in word lists, and the *context* labeler checks the preceding
words. Labelers may be noisy; :mod:`pagetide.llm.pii` estimates the reliability of each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pagetide.session import register_module_by_value

register_module_by_value(__name__)

LABELERS = ("pattern", "gazetteer", "context")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common English, French, German and Spanish names, and the titles that precede names.
_GIVEN_NAMES = _words("""
    alice ana andrew anna antonio barbara bob camille carlos carmen charles christopher claire daniel david elena
    elizabeth emily emma francisco george hans isabel james jane javier jean jennifer jessica john josé joseph juan
    julia karen klaus laura linda lisa lucas luis manuel maria maría marie mark mary matthew michael michel nicolas
    olivia patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""")
_SURNAMES = _words("""
    anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    harris hoffmann jackson johnson jones lee lopez lópez martin martinez martínez meyer miller moore moreau müller
    pérez rodriguez rodríguez sánchez schmidt schneider smith taylor thompson wagner walker weber williams wilson
""")
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Mme|Herr|Frau|Sra?)\.? "
# Common top-level domains, and mailboxes that belong to a role rather than a person.
_TOP_LEVEL_DOMAINS = _words(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"
)
_ROLE_MAILBOXES = _words(
    "abuse admin contact git help info no-reply noreply postmaster sales support webmaster"
)
# Prefixes of card numbers, international phone numbers, IBANs and reserved IP addresses, which identify no individual.
_CARD_ISSUERS = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+31",
    "+33",
    "+34",
    "+39",
    "+41",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)
_IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FI",
    "FR",
    "GB",
    "IE",
    "IT",
    "LU",
    "NL",
    "NO",
    "PL",
    "PT",
    "SE",
)
_RESERVED_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
_STREET_TYPES = _words(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)
# Context words indicating that the number or name that follows does not identify a person.
_NON_PII_CUES = _words(
    "build invoice isbn item order ref release revision serial sku tracking version"
)
_PLACE_CUES = _words("in near the")


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    Attributes:
        sign: An RE2 prefilter that matches every line containing a candidate; purely an optimisation.
        candidates: A pattern for the ``regex`` module. Its leftmost, non-overlapping matches are the candidates.
        is_base: Whether a candidate accepted by the pattern labeler is reported regardless of the other votes.
    """

    name: str
    sign: str
    candidates: str
    pattern: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: frozenset[str]
    counter_cues: frozenset[str] = _NON_PII_CUES
    is_base: bool = False

    def votes(self, found: str, words_before: Sequence[str]) -> tuple[int, int, int]:
        """Return the :data:`LABELERS` votes for a candidate and its preceding lowercase words. The nearest cue wins."""
        cue_votes = (
            (word in self.cues) - (word in self.counter_cues)
            for word in reversed(words_before)
        )
        return (
            self.pattern(found),
            self.gazetteer(found),
            next(filter(None, cue_votes), 0),
        )


def _to_vote(condition: object) -> int:
    return 1 if condition else -1


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _prefix_labeler(
    prefixes: tuple[str, ...], vote: int = 1, otherwise: int = 0
) -> Callable[[str], int]:
    return lambda found: vote if found.startswith(prefixes) else otherwise


def _regex_labeler(pattern: str, otherwise: int = -1) -> Callable[[str], int]:
    return lambda found: 1 if re.match(pattern, found) else otherwise


def _constant_labeler(vote: int) -> Callable[[str], int]:
    return lambda found: vote


def _label_ip_format(found: str) -> int:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return _to_vote(all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets))


def _label_card_format(found: str) -> int:
    digits = _extract_digits(found)
    luhn_terms = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return _to_vote(
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _label_phone_format(found: str) -> int:
    return _to_vote(9 <= len(_extract_digits(found)) <= 15)


def _label_iban_format(found: str) -> int:
    iban = found.replace(" ", "")
    return _to_vote(
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _label_known_mailbox(found: str) -> int:
    parts = re.findall(r"[\w-]+", found.lower())
    return -1 if parts[0] in _ROLE_MAILBOXES else int(parts[-1] in _TOP_LEVEL_DOMAINS)


def _label_known_name(found: str) -> int:
    first, *_, last = found.lower().split()
    has_title = re.match(_TITLE, found)
    has_surname = last in _SURNAMES
    if first in _GIVEN_NAMES or (has_title and has_surname):
        return 1
    return 0 if has_title or has_surname else -1


def _label_known_street(found: str) -> int:
    return _to_vote(_STREET_TYPES.intersection(found.lower().split()[2:]))


_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}+"
_MAIL_CUES = _words("contact correo courriel email from mail reach to write")
_PHONE_CUES = _words(
    "call cell fax mobile phone tel telefon teléfono telephone téléphone whatsapp"
)

# The lookbehinds keep the search linear on long runs of one character class. They do not change what is matched.
PII_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _constant_labeler(1),
        _label_known_mailbox,
        _MAIL_CUES,
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _label_ip_format,
        _prefix_labeler(_RESERVED_NETWORKS, vote=-1),
        _words("addr address client from host ip login"),
        is_base=True,
    ),
    PiiKind(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _label_card_format,
        _prefix_labeler(_CARD_ISSUERS, vote=0, otherwise=-1),
        _words("amex card carte credit debit karte mastercard tarjeta visa"),
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _label_phone_format,
        _prefix_labeler(_CALLING_CODES),
        _PHONE_CUES,
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        "[0-9]{3}",
        r"(?<![\w+)]|[0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![ .-]?[0-9]|\w)",
        _regex_labeler(
            r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
            otherwise=0,
        ),
        _prefix_labeler(("800", "(800", "888", "(888", "0800"), vote=-1),
        _PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)[\[(]at[\])]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _constant_labeler(1),
        _label_known_mailbox,
        _MAIL_CUES,
    ),
    PiiKind(
        "national_id",
        "-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _regex_labeler(r"(?!000|666|9)...-(?!00)..-(?!0000)"),
        _constant_labeler(0),
        _words("id security social ssn taxpayer"),
    ),
    PiiKind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _label_iban_format,
        _prefix_labeler(_IBAN_COUNTRIES, otherwise=-1),
        _words("account bank compte cuenta iban konto"),
    ),
    PiiKind(
        "street_address",
        f"[0-9] {_CAPITALIZED_WORD} {_CAPITALIZED_WORD}",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}",
        _constant_labeler(0),
        _label_known_street,
        _words("address at live lives resides ship"),
    ),
    PiiKind(
        "name",
        rf"(?:{_TITLE}|{_CAPITALIZED_WORD} ){_CAPITALIZED_WORD}",
        rf"\b(?:{_TITLE}(?:{_CAPITALIZED_WORD} )?|{_CAPITALIZED_WORD} (?!{_CAPITALIZED_WORD} {_CAPITALIZED_WORD}|{_TITLE})){_CAPITALIZED_WORD}\b",
        _regex_labeler(_TITLE, otherwise=0),
        _label_known_name,
        _words(
            "author contact dear name named nom nombre patient regards signed sincerely"
        ),
        _PLACE_CUES,
    ),
)

BASE_PII_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_base)
