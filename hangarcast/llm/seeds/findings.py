"""Labelled seed data for the secret classifier. All values are synthetic, from a seeded RNG."""

import json
import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.llm.seeds.dictionary import DICTIONARY

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_BASE62 = string.ascii_letters + string.digits
# (before, after) text pairs that mark a value as a credential or as harmless.
_CREDENTIAL_CONTEXTS = [
    ('token = "', '"'),
    ("api_key: '", "'"),
    ("export SECRET_KEY=", "\n"),
    ('"password": "', '",'),
    ("Authorization: Bearer ", "\n"),
    ("client_secret=", "&"),
    ("postgres://app:", "@db.example.com"),
    ("access key ", " "),
]
_HARMLESS_CONTEXTS = [
    ("commit ", "\n"),
    ('checksum = "', '"'),
    ("sha256:", " "),
    ('"etag": "', '",'),
    ("data:image/png;base64,", '"'),
    ("uuid=", " "),
    ("", " (md5)"),
]
_PLAIN_CONTEXTS = [
    ("", " "),
    ("", ". "),
    ("\n", "\n"),
    ('name = "', '"'),
    ("id: ", ", "),
]
_PATHS = ["", "", "web", "src/main.py", ".env", "deploy/config.yaml", "notes.txt"]
_SAMPLE_PATHS = ["tests/fixtures/data.json", "docs/guide.md", "packages.lock"]


def generate_seed_findings(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings, about 40% of which are secrets."""
    rng = random.Random(seed)
    records_json = json.dumps([_random_finding(rng) for _ in range(count)])
    parsed = F.from_json(F.lit(records_json), f"array<struct<{FINDING_SCHEMA}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def _random_finding(rng: random.Random) -> dict:
    all_contexts = _CREDENTIAL_CONTEXTS + _HARMLESS_CONTEXTS + _PLAIN_CONTEXTS
    all_paths = _PATHS + _SAMPLE_PATHS
    # Digests and passwords are secrets only in a credential context. Random keys are secrets
    # unless their context or path marks them as harmless.
    scenarios: list[tuple[bool, list[Callable], list, list]] = [
        (
            True,
            [_random_digest, _random_digest, _random_uuid],
            _CREDENTIAL_CONTEXTS,
            all_paths,
        ),
        (
            True,
            [_random_key, _random_jwt, _random_password],
            _CREDENTIAL_CONTEXTS,
            all_paths,
        ),
        (True, [_random_key, _random_key, _random_jwt], _PLAIN_CONTEXTS, _PATHS),
        (
            False,
            [_random_digest, _random_uuid, _random_number],
            _HARMLESS_CONTEXTS + _PLAIN_CONTEXTS,
            all_paths,
        ),
        (False, [_random_key, _random_digest], _HARMLESS_CONTEXTS, all_paths),
        (False, [_random_key, _random_identifier], _PLAIN_CONTEXTS, _SAMPLE_PATHS),
        (
            False,
            [
                _random_identifier,
                _random_pseudoword,
                _random_pseudoword,
                _random_filler,
            ],
            all_contexts,
            all_paths,
        ),
        (
            False,
            [_random_placeholder, _random_identifier],
            _CREDENTIAL_CONTEXTS,
            all_paths,
        ),
    ]
    is_secret, generators, contexts, paths = rng.choice(scenarios)
    before, after = rng.choice(contexts)
    return {
        "value": rng.choice(generators)(rng),
        "before": f"{_random_pseudoword(rng)[:6]} {before}",
        "after": f"{after}{_random_pseudoword(rng)[:6]}",
        "path": rng.choice(paths),
        "is_secret": is_secret,
    }


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _random_digest(rng: random.Random) -> str:
    hex_digits = rng.choice(["0123456789abcdef", "0123456789ABCDEF"])
    return _random_string(rng, hex_digits, rng.choice([32, 40, 64]))


def _random_uuid(rng: random.Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128)))


def _random_number(rng: random.Random) -> str:
    groups = [_random_string(rng, string.digits, 4) for _ in range(rng.randint(4, 6))]
    return rng.choice(["", "", "-"]).join(groups)


def _random_key(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return "AKIA" + _random_string(rng, string.ascii_uppercase + "234567", 16)
    prefix = rng.choice(["", "", "ghp_", "sk-", "xoxb-", "AIza"])
    return prefix + _random_string(
        rng, _BASE62 + rng.choice(["", "+/"]), rng.randint(20, 64)
    )


def _random_jwt(rng: random.Random) -> str:
    return "eyJ" + ".".join(
        _random_string(rng, _BASE62 + "-_", rng.randint(20, 60)) for _ in range(3)
    )


def _random_password(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return _random_string(rng, _BASE62 + "!#%", rng.randint(8, 18))
    return f"{_random_pseudoword(rng)[:7].title()}{rng.randint(1, 9999)}{rng.choice('!#_?')}"


def _random_identifier(rng: random.Random) -> str:
    words = rng.choices(DICTIONARY, k=rng.randint(2, 8))
    if rng.random() < 0.3:
        words.insert(rng.randint(1, len(words)), str(rng.randint(1, 2030)))
    separator, apply_case = rng.choice(
        [
            ("_", str.lower),
            ("_", str.upper),
            ("-", str.lower),
            ("/", str.lower),
            ("", str.title),
        ]
    )
    return separator.join(map(apply_case, words))


def _random_pseudoword(rng: random.Random) -> str:
    """Generate a pronounceable nonsense word that mimics out-of-vocabulary compounds."""
    syllables = [
        _random_string(rng, "bcdfghhklmnnprrsstttvwz", rng.randint(0, 3))
        + rng.choice("aeeiou")
        for _ in range(rng.randint(7, 14))
    ]
    return rng.choice([str.lower, str.title, str.upper])("".join(syllables))


def _random_filler(rng: random.Random) -> str:
    return rng.choice("xXA0-_") * rng.randint(16, 90)


def _random_placeholder(rng: random.Random) -> str:
    name = _random_identifier(rng)
    placeholders = [
        f"<{name}>",
        f"${{{name}}}",
        f"your_{name}",
        f"{name}()",
        "[SECRET]",
        "********",
    ]
    return rng.choice(placeholders)
