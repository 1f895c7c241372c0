"""Gazetteers used as evidence for or against a span being PII. All entries are lowercase."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = _word_set(
    """alejandro alice amanda andrea andreas andrew anna anthony antonio barbara brian camille carlos carmen catherine
    charles charlotte christian christine christopher claire claudia daniel david diego elena elizabeth emily emma
    fernando francisco françois george hannah hans helen isabel isabelle jacques james jane javier jean jennifer
    jessica john jorge josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucía luis manuel margaret
    maria maría marie martin mary matthew michael michel miguel monika nancy nathalie nicolas olivia pablo patricia
    paul pedro peter petra philippe pierre richard robert sabine sandra sarah sophie stefan steven susan thomas
    ursula william wolfgang"""
)
SURNAMES = _word_set(
    """anderson becker bernard brown clark davis dubois dupont durand fernández fischer garcia garcía gómez gonzález
    harris hernández hoffmann jackson johnson jones lefebvre leroy lewis lópez martínez meyer miller moore moreau
    müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner walker weber
    williams wilson"""
)
# Words indicating that a capitalized phrase is a place, an organization, a date or the start of a sentence.
NON_PERSON_WORDS = _word_set(
    """and avenue bank center city college company corp county das der die east foundation gmbh group hotel inc
    institute lake las les license los ltd monday mount museum new north park press public river road saint san school
    south street sunday the this united university west"""
)
# Personal email providers, and role-based mailbox names (RFC 2142 and common usage).
MAIL_PROVIDERS = _word_set(
    "aol gmail gmx googlemail hotmail icloud live orange outlook proton protonmail yahoo yandex"
)
ROLE_MAILBOXES = _word_set(
    "abuse admin contact help hostmaster info no-reply noreply postmaster sales support webmaster"
)
# Street types.
STREET_WORDS = _word_set(
    "allee ave avenida avenue blvd boulevard calle court drive gasse lane place platz rd road rue st straße street"
)
# Card number prefixes of the major card networks.
CARD_PREFIXES = (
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
# Calling codes of the countries with the most web pages.
CALLING_CODES = tuple(
    "+1 +7 +31 +32 +33 +34 +39 +41 +43 +44 +46 +48 +49 +52 +55 +61 +81 +86 +91".split()
)
# IP prefixes that cannot identify a person: unspecified, private, loopback, link-local, and network masks.
LOCAL_NETWORKS = (
    "0.",
    "10.",
    "127.",
    "169.254.",
    "192.168.",
    "255.",
    "fc",
    "fd",
    "fe80:",
)
# IBAN length by country code.
IBAN_LENGTHS = {
    "at": 20,
    "be": 16,
    "ch": 21,
    "de": 22,
    "es": 24,
    "fr": 27,
    "gb": 22,
    "ie": 22,
    "it": 27,
    "nl": 18,
}
# Access key prefixes of well-known services.
KEY_PREFIXES = (
    "aiza",
    "akia",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context words that suggest each PII type.
CONTEXT_CUES = {
    "email": _word_set("contact correo courriel email mail mailto reach write"),
    "ip": _word_set("address client host ip login remote visitor"),
    "card": _word_set(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax mobile móvil phone tel telefon teléfono telephone téléphone"
    ),
    "iban": _word_set("account compte cuenta iban konto"),
    "ssn": _word_set("security ssn"),
    "secret": _word_set(
        "apikey auth bearer credential key passwd password secret token"
    ),
    "address": _word_set(
        "address adresse anschrift dirección lives resides ship wohnt"
    ),
    "birth_date": _word_set(
        "birth birthday born dob geboren nacida nacido naissance né née"
    ),
    "name": _word_set(
        "dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora sincerely"
    ),
}
# Context words that suggest a non-personal number or identifier.
NON_PII_CUES = _word_set(
    "build checksum commit digest doi ean hash invoice isbn md5 order published release serial sha sha1 sha256 sku "
    "tracking updated uuid version"
)
