"""Synthetic training examples for the secret tagger, generated without using real credentials.

Corpus passages supply ordinary text. Random secrets in common formats are injected into some passages, and hard
negatives (harmless values that resemble secrets) into others. Generated code snippets supply identifiers.
"""

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_PASSAGE_WORDS = 12

# Publicly documented access token prefixes, common key names for secret and non-secret values, and file types.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "rk_live_",
    "AIza",
    "hf_",
    "npm_",
    "pypi-",
)
SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "pass",
        "passphrase",
        "secret",
        "token",
        "api_key",
        "apikey",
        "apiKey",
        "auth",
    ),
    *(
        "access_token",
        "client_secret",
        "secret_key",
        "private_key",
        "db_password",
        "credentials",
        "x-api-key",
    ),
)
_NON_SECRET_NAMES = (
    "name",
    "id",
    "host",
    "user",
    "version",
    "path",
    "type",
    "date",
    "title",
    "url",
    "file",
    "value",
)
_CONFIG_FILES = (
    ".env",
    "settings.py",
    "config.yml",
    "app.json",
    "deploy.sh",
    "main.js",
    "app.properties",
)
_PROSE_FILES = ("README.md", "notes.txt", "index.html", "guide.rst")

# Templates for embedding values in text. A secret in a sentence can only be recognised from its context.
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{}"',
    "{name}={}",
    "{name}: {}",
    '"{name}": "{}",',
    "{name} = '{}'",
    "export {name}={}",
)
_SENTENCE_TEMPLATES = (
    *(
        "the {name} is {}",
        "my {name} is {}.",
        "--{name} {}",
        "Authorization: Bearer {}",
        "Authorization: Basic {}",
    ),
    *(
        "https://admin:{}@{word}.example.org/",
        "postgres://{word}:{}@localhost:5432/app",
        "?{name}={}&page=2",
    ),
)
_NON_SECRET_TEMPLATES = (
    *(
        "the {name} is {word}",
        "enter your {name} {word}",
        "{name}: {word}",
        '{name} = os.environ["{name}"]',
    ),
    *(
        "{name} = None",
        "{name}: ${{{name}}}",
        "{name} = get_{word}()",
        "a {name} of 12 characters",
    ),
)
# Code line templates, where each ``@`` is an identifier placeholder, and common words for building identifiers.
_CODE_TEMPLATES = (
    *(
        "@ = @(@, @)",
        "self.@ = @",
        "def @(self, @, @=None):",
        "@.@(@=@)",
        "from @ import @, @",
        "class @(@):",
    ),
    *(
        "return @[@]",
        '"@", "@",',
        "'@': '@',",
        "if not @.@:",
        "raise @(@)",
        "# @ @ @ @.",
        "@ = '@'",
        "@ = @.@()",
    ),
    *(
        "@, @ = @.@(@)",
        "const @ = new @(@);",
        "@: @,",
        "@ = @",
        "for @ in @:",
        "@ = 0x@",
        "@(@, '@-@', @)",
        "@/@/@.@",
    ),
)
_CODE_WORDS = """
    get set item name value file path read write text line list node base key error handler type default string buffer
    user object parse format http url xml utf8 int32 float64 sha256 ipv6 b64 md5 io os db id max size to is of a x
""".split()
_FILLER = "please keep this note with the other papers until the office opens again on Monday morning"


class Example(NamedTuple):
    """A training text, the code point spans of its secrets, and an optional source file name."""

    text: str
    secrets: Sequence[tuple[int, int]]
    file_name: str = ""


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int = 8000, seed: int = 0
) -> Iterator[Example]:
    """Yield an even mix of code snippets and passages of ``texts`` with a secret, a hard negative or neither."""
    rng = Random(seed)
    texts = [text for text in texts if text.strip()] or [_FILLER]
    for i in range(num_examples):
        words = _sample_passage(rng.choice(texts), rng)
        split_idx = rng.randint(0, len(words))
        before = " ".join(words[:split_idx]) + rng.choice("   \n") * bool(split_idx)
        after = rng.choice("   \n") + " ".join(words[split_idx:])
        word = rng.choice(re.findall(r"[^\W\d_]+", " ".join(words)) + _FILLER.split())
        if i % 4 == 0:
            prefix, secret, suffix = _generate_secret_in_context(word, rng)
            start = len(before + prefix)
            yield Example(
                before + prefix + secret + suffix + after,
                [(start, start + len(secret))],
                _file(rng, 0.8),
            )
        elif i % 4 == 1:
            yield Example(_generate_code_snippet(word, rng), [], _file(rng, 0.8))
        else:
            non_secret = _generate_hard_negative(word, rng) if i % 4 == 2 else word
            yield Example(before + non_secret + after, [], _file(rng, 0.35))


def _sample_passage(text: str, rng: Random) -> list[str]:
    """Sample consecutive words. Half the samples target a digit, if any, as addresses and numbers are hard cases."""
    anchor = rng.randrange(len(text))
    if rng.random() < 0.5 and (digit_match := re.compile("[0-9]").search(text, anchor)):
        anchor = digit_match.start()
    words = text[max(0, anchor - 40) : anchor + 120].split()
    return words[1:-1][:_PASSAGE_WORDS] or words or _FILLER.split()


def _generate_secret_in_context(word: str, rng: Random) -> tuple[str, str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    standalone_secrets = (
        rng.choice(_TOKEN_PREFIXES) + random_string(_ALPHANUMERIC, 20, 48),
        rng.choice(("AKIA", "ASIA"))
        + random_string(string.ascii_uppercase + string.digits, 16, 16),
        f"xoxb-{random_string(string.digits, 10, 13)}-{random_string(string.digits, 10, 13)}-{random_string(_ALPHANUMERIC, 24, 24)}",
        f"eyJ{random_string(_ALPHANUMERIC, 17, 33)}.eyJ{random_string(_ALPHANUMERIC, 20, 90)}.{random_string(_ALPHANUMERIC + '-_', 43, 43)}",
        random_string(_ALPHANUMERIC, 1, 1)
        + random_string(_ALPHANUMERIC + "+/", 30, 86)
        + random_string(_ALPHANUMERIC, 1, 1),
    )
    contextual_secrets = (
        random_string(rng.choice((_HEX, _HEX.upper())), 16, 64),
        random_string(_ALPHANUMERIC, 8, 40),
        word.title()
        + random_string("!#$%&*_-", 0, 1)
        + random_string(string.digits, 1, 4)
        + random_string(string.ascii_lowercase, 0, 4),
        word + random_string(string.digits, 1, 4),
        str(uuid.UUID(int=rng.getrandbits(128))),
    )
    secret = rng.choice(standalone_secrets + contextual_secrets)
    if secret in standalone_secrets and rng.random() < 0.5:
        return "", secret, ""
    template = rng.choice(_ASSIGNMENT_TEMPLATES + _SENTENCE_TEMPLATES)
    prefix, suffix = template.format(
        "\0", name=_sample_name(SECRET_NAMES, rng), word=word
    ).split("\0")
    return prefix, secret, suffix


def _generate_hard_negative(word: str, rng: Random) -> str:
    a, b, c, d = (rng.randrange(256) for _ in range(4))
    values = (
        f"v{a % 9}.{b % 30}.{c}",
        f"20{a % 30:02}-{b % 12 + 1:02}-{c % 28 + 1:02}T{d % 24:02}:30:00Z",
        f"{a}.{b}.{c}.{d}",
        f"{word}.{a}@mail{b % 10}.example.com",
        f"+{a % 50} ({b + 200}) 555-{c * 30 + 1000}",
        f"https://{word}.example.org/{a * b}/{word}-{c}.html",
        f"/usr/lib/{word}{a % 4}/x86_64",
        str(uuid.UUID(int=rng.getrandbits(128))),
        *(
            f"get{word.title()}ByCustomerId",
            f"{word.upper()}_MAX_SIZE",
            f"IMG_{a * b}.jpg",
            f"{word}{a}",
        ),
        *(
            f"{a * b * c}",
            f"#{a:02x}{b:02x}ff",
            f"{a}x{b}px",
            f"{a}th",
            f"ISO{a * 40}",
            "sha256",
            "utf8",
            "H2O",
        ),
    )
    if rng.random() < 0.25:
        return rng.choice(_NON_SECRET_TEMPLATES).format(
            name=_sample_name(SECRET_NAMES, rng), word=word
        )
    template = (
        rng.choice((*_ASSIGNMENT_TEMPLATES, "the {name} is {}"))
        if rng.random() < 0.5
        else "{}"
    )
    return template.format(
        rng.choice(values), name=_sample_name(_NON_SECRET_NAMES, rng)
    )


def _generate_code_snippet(word: str, rng: Random) -> str:
    """Generate a few secret-free lines of code with mixed naming styles and frequent secret-related identifiers."""

    def generate_identifier(_: re.Match) -> str:
        if rng.random() < 0.15:
            return _sample_name(SECRET_NAMES, rng)
        parts = rng.choices([word, *_CODE_WORDS], k=rng.choice((1, 1, 2, 2, 3, 4, 6)))
        pascal_case = "".join(
            part.upper() if len(part) < 5 and rng.random() < 0.2 else part.title()
            for part in parts
        )
        snake_case = "_".join(parts)
        return rng.choice(
            (
                snake_case,
                f"_{snake_case}",
                snake_case.upper(),
                "".join(parts),
                pascal_case,
                f"get{pascal_case}",
            )
        )

    lines = (
        " " * rng.choice((0, 4, 8)) + line for line in rng.choices(_CODE_TEMPLATES, k=3)
    )
    return re.sub(
        "@",
        generate_identifier,
        "\n".join(lines).replace("0x@", hex(rng.getrandbits(32))),
    )


def _sample_name(names: Sequence[str], rng: Random) -> str:
    return rng.choice((str, str, str.upper, str.title))(rng.choice(names))


def _file(rng: Random, config_probability: float) -> str:
    return rng.choice(
        (
            "",
            rng.choice(
                _CONFIG_FILES if rng.random() < config_probability else _PROSE_FILES
            ),
        )
    )
