"""The kinds of personal data: how candidates for each are found, and what the labelers know about it.

All patterns are Java regular expressions. The finders use possessive repeats and begin only where a run of their
characters does. They match what the plain forms would, but in linear time and constant stack on any text.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class EntityType:
    """A type of personal data.

    ``finder`` matches candidate spans. Each other pattern defines one labeler, which abstains if the pattern is unset.
    """

    name: str
    finder: str
    convincing: str | None = None
    implausible: str | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str | None = None


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common English, Spanish, French and German words for each category, and well-known access key prefixes.
_GIVEN_NAMES = _regex_alternation(
    """Alejandro Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Catherine Charles Claire
    Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel James Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis Lukas Manuel Maria María Marie Mary Michael Michel
    Monika Nathalie Nicolas Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang"""
)
_NON_PERSON_WORDS = _regex_alternation(
    """Airport Avenue Bank Church City College Company Foundation Hospital Hotel Inc Institute Island License Ltd Museum
    Park Road School Square Station Street University"""
)
_STREET_TYPES = _regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street St Terrace"
)
_KEY_PREFIXES = _regex_alternation(
    "AIza AKIA ASIA eyJ ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
)
_EMAIL_TLDS = _regex_alternation("com de edu es fr gov io net org uk")
_IBAN_COUNTRIES = _regex_alternation(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
)

# Context words indicating that the following number or code is not a personal identifier.
NEGATIVE_CUES = _regex_alternation(
    "build checksum commit digest doi hash invoice isbn md5 order revision sha1 sha256 sku version"
)
_EMAIL_CUES = _regex_alternation("contact correo courriel e-mail email mail")
_PHONE_CUES = _regex_alternation(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_ACCOUNT_CUES = _regex_alternation(
    "account amex card carte compte cuenta iban karte konto mastercard tarjeta visa"
)
_REPEATED_DIGIT_PATTERN = r"^\D*+(\d)(?:\D*+\1)*+\D*+$"

EMAIL = EntityType(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    implausible=r"(?i)\.(?:\d+|gif|jpe?g|png)$",
    listed=rf"(?i)\.{_EMAIL_TLDS}$",
    excluded=r"(?i)^(?:admin|info|no-?reply|postmaster|support)@",
    cues=_EMAIL_CUES,
)
IP = EntityType(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    implausible=r"^\d\.\d\.\d\.\d$",
    excluded=r"^(?:0|127|255)\.",
    cues=_regex_alternation("address client host ip server"),
)
CARD = EntityType(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    implausible=_REPEATED_DIGIT_PATTERN,
    listed=r"^(?:3[47]|4|5[1-5]|6011)",
    cues=_ACCOUNT_CUES,
)
PHONE = EntityType(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    implausible=_REPEATED_DIGIT_PATTERN,
    cues=_PHONE_CUES,
)

BASE_ENTITY_TYPES = (EMAIL, IP, CARD, PHONE)
LEARNED_ENTITY_TYPES = (
    EntityType(
        "masked_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[({](?:at|AT)[\])}] ?[\w-]++(?:(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)[\w-]++)++",
        convincing=r"\W[a-z]{2,6}$",
        listed=rf"(?i)\W{_EMAIL_TLDS}$",
        cues=_EMAIL_CUES,
    ),
    EntityType(
        "local_phone",
        r"(?=[(\d])(?<![\w+.-])(?<![\d)] )(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}+(?![\w-]|\.\d)",
        convincing=r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$",
        implausible=r"^(?:\D*+\d){0,6}$|^\d{4}-\d\d-\d\d$|^\d\d\.\d\d\.\d{4}$|^\d{1,3}(?:\.\d{1,3}){3}$",
        cues=_PHONE_CUES,
    ),
    EntityType(
        "national_id",
        r"(?=\d)(?<![\w-])(?:\d{3}-\d\d-\d{4}|\d{8}[A-Z]|\d{9})(?![\w-])",
        convincing=r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
        implausible=_REPEATED_DIGIT_PATTERN,
        cues=_regex_alternation(r"ausweis dni nif passport social\ssecurity ssn"),
    ),
    EntityType(
        "account",
        r"(?=[A-Z\d])(?<![\w-])(?<!\d )(?:[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?|\d{10,15})(?![\w-])",
        implausible=_REPEATED_DIGIT_PATTERN,
        listed=rf"^{_IBAN_COUNTRIES}|^3[47]\d{{13}}$",
        cues=_ACCOUNT_CUES,
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        implausible=r"(.)\1{7}",
        listed=f"^{_KEY_PREFIXES}",
        excluded=r"(?i)changeme|example|placeholder|your[_-]",
        cues=_regex_alternation("apikey auth bearer key passwd password secret token"),
    ),
    EntityType(
        "address",
        r"(?=\d)(?<![\w.-])\d{1,5}(?: \p{Lu}\p{Ll}{1,20}+){2,3}+",
        listed=rf" {_STREET_TYPES}\b",
        cues=_regex_alternation("address adresse deliver dirección lives resides"),
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}{1,20}+ (?:\p{Lu}\. )?\p{Lu}\p{Ll}{1,20}+(?!\p{L}| \p{Lu}\p{Ll})",
        implausible=r"^(\S+) \1$",
        listed=f"^{_GIVEN_NAMES} ",
        excluded=rf"\b{_NON_PERSON_WORDS}\b",
        cues=_regex_alternation(
            "dear dr frau herr madame mme monsieur mr mrs ms name patient prof señor señora signed sra"
        ),
    ),
)
