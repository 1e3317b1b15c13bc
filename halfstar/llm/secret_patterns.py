"""Default secret scan detectors, and the rules that link their matches into credentials."""

from typing import NamedTuple


class Detector(NamedTuple):
    """Detects one `kind` of credential part: the `part` capture group of `pattern`, or else the whole match.

    Matches don't overlap, and a match is dropped if its part is outside the bounds on length or entropy
    (in bits per character). A weak part is reported only within a credential. The pattern must be valid
    in both RE2 and `re`. It should use only ASCII characters and avoid repeated groups, because `re`
    keeps backtracking state for each repetition.
    """

    kind: str
    pattern: str
    is_weak: bool = True
    min_length: int = 1
    max_length: int | None = None
    min_entropy: float = 0.0


class CredentialRule(NamedTuple):
    """Defines a credential as a secret with an identifier or an endpoint within `reach` characters."""

    name: str
    secrets: tuple[str, ...]
    identifiers: tuple[str, ...]
    endpoints: tuple[str, ...]
    needs_identifier: bool = False
    reach: int = 300


def _assignment_pattern(names: str, value: str) -> str:
    """Build a regex for a value assigned to one of `names` in config, source code, connection strings or commands."""
    assignment_prefix = rf"""(?:\b|_)(?i:{names})["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
    return rf"""(?:{assignment_prefix}|--(?i:{names}) +)["']?(?P<part>{value})"""


def _xml_element_pattern(names: str, value: str) -> str:
    """Build a regex for a value that is the entire content of an XML element whose tag is one of `names`."""
    return rf"<(?i:{names})>(?P<part>{value})</"


_PASSWORD_NAMES = "pass(?:word|wd|phrase)?|pwd|secret"
_USER_NAMES = "user(?:[_ ]?(?:name|id))?|uid|login"
_HOST_NAMES = "host(?:name)?|server|data source"
_USER = r"[A-Za-z0-9._@][A-Za-z0-9._@-]+"
_URL_USER = r"[A-Za-z0-9._%+-]"
_URL_PASSWORD = r"[A-Za-z0-9._%+~!$&*=^-]"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?(?::[0-9]{1,5})?"
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY-----"

# Detectors counted in the secret report: assigned secrets, access key ids and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<part>[A-Za-z0-9+/_.=-]+)""",
        is_weak=False,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", is_weak=False),
    Detector("hex", r"[0-9a-f]{16,}", is_weak=False),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}[A-Za-z0-9+/=\\ \t\r\n]+-----END {_KEY_LABEL}",
        is_weak=False,
    ),
    # Low-confidence secrets that could also be checksums, encoded data or ordinary words.
    Detector("secret_key", r"[A-Za-z0-9+/]{40,}", max_length=40, min_entropy=4.1),
    Detector(
        "account_key",
        r"[A-Za-z0-9+/]{86,}={0,2}",
        min_length=88,
        max_length=88,
        min_entropy=4.5,
    ),
    Detector(
        "password",
        _assignment_pattern(_PASSWORD_NAMES, r"[!#-&*+\--:<-~]+"),
        min_length=4,
    ),
    Detector(
        "password", _xml_element_pattern(_PASSWORD_NAMES, "[!-;=-~]+"), min_length=4
    ),
    Detector("url_password", rf"://{_URL_USER}*:(?P<part>{_URL_PASSWORD}+)@"),
    Detector(
        "bearer", r"\b(?i:bearer) +(?P<part>[A-Za-z0-9._~+/=-]{16,})", min_entropy=3.5
    ),
    # Identifiers.
    Detector("session_key_id", r"\bASIA[A-Z0-9]{16}\b"),
    Detector("account_sid", r"\bAC[0-9a-f]{32}\b"),
    Detector(
        "account_name",
        _assignment_pattern("account_?name", r"[a-z0-9]+"),
        min_length=3,
        max_length=24,
    ),
    Detector(
        "client_id",
        _assignment_pattern("(?:client|app)[_-]?id", r"[A-Za-z0-9._-]+"),
        min_length=8,
    ),
    Detector("user_name", _assignment_pattern(_USER_NAMES, _USER)),
    Detector("user_name", _xml_element_pattern(_USER_NAMES, _USER)),
    Detector("url_user", rf"://(?P<part>{_URL_USER}+):{_URL_PASSWORD}+@"),
    # Endpoints.
    Detector(
        "host",
        _assignment_pattern(_HOST_NAMES, rf"(?:[a-z]+://)?{_HOST}"),
        min_length=2,
    ),
    Detector("host", _xml_element_pattern(_HOST_NAMES, _HOST), min_length=2),
    Detector(
        "url_host", rf"://(?:{_URL_USER}*(?::{_URL_PASSWORD}*)?@)?(?P<part>{_HOST})"
    ),
)

_ENDPOINT_KINDS = ("host", "url_host")
CREDENTIAL_RULES = (
    CredentialRule(
        "access_key",
        ("assign", "secret_key"),
        ("access", "session_key_id"),
        _ENDPOINT_KINDS,
        needs_identifier=True,
    ),
    CredentialRule(
        "storage_account",
        ("account_key",),
        ("account_name",),
        _ENDPOINT_KINDS,
        needs_identifier=True,
    ),
    CredentialRule(
        "api_client",
        ("assign", "hex", "secret_key", "password"),
        ("client_id", "account_sid"),
        _ENDPOINT_KINDS,
        needs_identifier=True,
    ),
    CredentialRule(
        "login", ("assign", "password"), ("user_name",), ("host",), reach=150
    ),
    CredentialRule(
        "url_login", ("url_password",), ("url_user",), ("url_host",), reach=1
    ),
    CredentialRule("bearer_token", ("bearer",), (), _ENDPOINT_KINDS),
)

# Placeholders for secrets in templates and documentation: variables, CLI options, masked values and field names.
PLACEHOLDER_PATTERN = r"(?i)[$%<{\[].*|--.*|(.)\1*+|(?:your|my)?[_-]?(?:pass(?:word|wd)?|pwd|secret)|changeme|example|none|null"
SCOPE_BOUNDARY_PATTERN = (
    # At a blank line, and before a line that is a `[section]` or begins with `---`.
    r"\n(?=[ \t\r]*\n|\[[^\]\n]*\][ \t\r]*\n|---(?!-))"
    # Between one object in braces and the next, which may have a name.
    r"""|\}(?=[\s,]*+[\w."'-]*+[ \t:=]*+\{)"""
    # Between two XML elements of the same name.
    r"|</(\w++)>(?=\s*+<\1[ >])"
)
