"""Synthetic labeled examples for credential formats that may be too rare to learn from a corpus.

The credentials are random strings in publicly documented formats; none of them is real.
"""

import random
import string

ORDINARY_LABEL = "ordinary"

_BASE62_CHARS = string.ascii_letters + string.digits
_URL_SAFE_CHARS = _BASE62_CHARS + "_-"
_HEX_CHARS = string.digits + "abcdef"

# Each part of a format is a literal string or an (alphabet, min_length, max_length) tuple.
_CREDENTIAL_FORMATS = {
    "github_token": ["gh", ("pos", 1, 1), "_", (_BASE62_CHARS, 30, 40)],
    "gitlab_token": ["glpat-", (_URL_SAFE_CHARS, 20, 26)],
    "slack_token": [
        "xox",
        ("bp", 1, 1),
        "-",
        (string.digits, 10, 13),
        "-",
        (string.digits, 10, 13),
        "-",
        (_BASE62_CHARS, 20, 34),
    ],
    "stripe_key": [("sr", 1, 1), "k_live_", (_BASE62_CHARS, 20, 40)],
    "google_key": ["AIza", (_URL_SAFE_CHARS, 35, 35)],
    "npm_token": ["npm_", (_BASE62_CHARS, 36, 36)],
    "session_key": ["ASIA", (string.ascii_uppercase + string.digits, 16, 16)],
    "web_token": ["eyJ", (_URL_SAFE_CHARS, 17, 120)],
    "upper_hex": [(_HEX_CHARS.upper(), 32, 64)],
}


def _random_credential(parts: list, rng: random.Random) -> str:
    return "".join(
        (
            part
            if isinstance(part, str)
            else "".join(rng.choices(part[0], k=rng.randint(*part[1:])))
        )
        for part in parts
    )


def _random_identifier(rng: random.Random) -> str:
    apply_case = rng.choice([str.lower, str.upper, str.capitalize])
    words = [
        apply_case("".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9))))
        for _ in range(rng.randint(4, 5))
    ]
    return rng.choice(["", "_", "-"]).join(words) + rng.choice(["", "", "2", "2024"])


def generate_standard_examples(n_per_label: int = 128) -> list[tuple[str, str]]:
    """Generate ``(label, token)`` pairs for common credential formats and benign identifiers."""
    rng = random.Random(0)
    credentials = [
        (label, _random_credential(parts, rng))
        for label, parts in _CREDENTIAL_FORMATS.items()
        for _ in range(n_per_label)
    ]
    return credentials + [
        (ORDINARY_LABEL, _random_identifier(rng)) for _ in range(n_per_label)
    ]
