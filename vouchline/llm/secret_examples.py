"""Synthetic labelled findings for bootstrapping the secret model until reviewed data is available.

Real credentials cannot be distributed, so every value here is synthetic: random strings in public
credential formats, and non-secret strings that resemble them.
"""

import uuid
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vouchline.llm.secret_patterns import find_secret_candidates

_ALPHANUMERIC_CHARS = ascii_letters + digits
_HEX_CHARS = digits + "abcdef"

# Public access token formats, as (prefix, alphabet, length of the random part).
TOKEN_FORMATS = (
    ("AKIA", ascii_uppercase + digits, 16),
    ("AIza", _ALPHANUMERIC_CHARS + "_-", 35),
    ("ghp_", _ALPHANUMERIC_CHARS, 36),
    ("glpat-", _ALPHANUMERIC_CHARS + "_-", 20),
    ("npm_", _ALPHANUMERIC_CHARS, 36),
    ("sk_live_", _ALPHANUMERIC_CHARS, 24),
    ("xoxb-", _ALPHANUMERIC_CHARS + "-", 44),
    ("eyJ", _ALPHANUMERIC_CHARS + "_-", 90),
)

# Config keys that hold credentials, and keys that hold random-looking but non-secret values.
SECRET_NAMES = (
    "password passwd pwd db_pass passphrase secret client_secret secret_key token access_token "
    "api_key apiKey private_key access_key credentials auth"
).split()
NON_SECRET_NAMES = (
    "commit sha256 md5 checksum etag request_id trace_id uuid revision digest integrity cache_key "
    "sort_key build"
).split()

# Config keys that only resemble credential keys, and common placeholders for credentials.
LOOKALIKE_NAMES = "author keyword keyboard passenger tokenizer authority key".split()
PLACEHOLDERS = (
    "********",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "<password>",
    "<your-api-key>",
    "${DB_PASSWORD}",
    "{{secret}}",
    "YOUR_ACCESS_TOKEN_HERE",
    "REDACTED",
    "example",
    "required",
    "os.environ.get(",
    "config.api_key",
)


def build_synthetic_findings(spark: SparkSession, lines: int = 6000) -> DataFrame:
    """Return the findings in synthetic lines, each with its context and an ``is_secret`` label."""
    examples = list(generate_synthetic_lines(lines, seed=0))
    rows = []
    findings_per_line = find_secret_candidates([line.encode() for line, *_ in examples])
    for (_, start, end, is_secret), findings in zip(examples, findings_per_line):
        for finding in findings:
            overlaps_value = finding.start < end and start < finding.end
            rows.append(
                {**finding._asdict(), "is_secret": is_secret and overlaps_value}
            )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows).drop_columns(["start", "end"])
    )


def generate_synthetic_lines(
    count: int, seed: int
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(line, start, end, is_secret)`` tuples, where the offsets locate the generated value."""
    generator = _ExampleGenerator(seed)
    for i in range(count):
        is_secret = i % 2 == 0
        before, value, after = generator.secret() if is_secret else generator.harmless()
        before = (
            generator.choice(["", f"{generator.prose()} ", f"{generator.prose()}\n"])
            + before
        )
        after += generator.choice(
            ["", f" {generator.prose()}", f"\n{generator.prose()}"]
        )
        yield before + value + after, len(before), len(before) + len(value), is_secret


class _ExampleGenerator(Random):
    """Generates random values with surrounding context, as ``(before, value, after)`` tuples."""

    def secret(self) -> tuple[str, str, str]:
        prefix, alphabet, length = self.choice(TOKEN_FORMATS)
        token = prefix + self.drawn(alphabet, length)
        password = self.drawn(_ALPHANUMERIC_CHARS + "!#$%&*", self.randint(8, 20))
        match self.randrange(6):
            case 0:
                return "", token, ""
            case 1:
                return (
                    self.choice(["Authorization: Bearer ", "bearer ", ""]),
                    self.base64(),
                    "",
                )
            case 2:
                return self.in_url(self.choice([password, self.drawn(_HEX_CHARS, 18)]))
        values = (
            token,
            password,
            self.base64(),
            self.drawn(_HEX_CHARS, self.choice([18, 32, 40, 64])),
        )
        return self.assigned(SECRET_NAMES, self.choice(values))

    def harmless(self) -> tuple[str, str, str]:
        identifier = str(uuid.UUID(int=self.getrandbits(128)))
        digest = self.drawn(_HEX_CHARS, self.choice([32, 40, 64]))
        words = [self.word() for _ in range(self.randint(4, 6))]
        phrase = self.choice(["", "", "-", "_", "/"]).join(words)
        match self.randrange(8):
            case 0:
                return self.assigned(SECRET_NAMES, self.choice(PLACEHOLDERS))
            case 1:
                return self.assigned(
                    NON_SECRET_NAMES, self.choice([identifier, digest])
                )
            case 2:
                return self.assigned(
                    LOOKALIKE_NAMES, self.choice([words[0] + words[1], phrase])
                )
            case 3:
                return self.in_url(self.choice([*PLACEHOLDERS, "password", "pass"]))
            case 4:
                prefix = self.choice(["data:image/png;base64,", 'integrity="sha384-'])
                blob = prefix, self.base64(), '"'
                return self.choice(
                    [blob, ("commit ", digest, ""), ("", identifier, "")]
                )
        camel_case = "".join(map(str.title, words))
        case_variants = phrase, phrase, phrase.capitalize(), phrase.upper(), camel_case
        return "", self.choice(case_variants), ""

    def assigned(self, names: list[str], value: str) -> tuple[str, str, str]:
        name = self.choice([str, str, str.upper])(self.choice(names))
        quote = self.choice(["", '"', "'"])
        return name + self.choice(["=", " = ", ": ", '": ']) + quote, value, quote

    def in_url(self, value: str) -> tuple[str, str, str]:
        scheme = self.choice(["https", "postgres", "redis", "ftp"])
        return f"{scheme}://{self.word()}:", value, f"@{self.word()}.example"

    def base64(self) -> str:
        return self.drawn(
            _ALPHANUMERIC_CHARS + self.choice(["", "+/", "_-"]), self.randint(24, 64)
        )

    def drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def word(self) -> str:
        syllable_alphabets = [
            self.choice([ascii_lowercase, "hlnrst"]),
            "aeiou",
            "dhnrst",
        ]
        return "".join(map(self.choice, syllable_alphabets * 3))[: self.randint(3, 9)]

    def prose(self) -> str:
        words = (
            self.word() + self.choice(["", "", "", "é", ",", "."]) for _ in range(5)
        )
        return self.choice([str, str, str.capitalize, str.upper])(" ".join(words))
