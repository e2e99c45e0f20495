"""Secret scans: candidate strings judged by a random forest.

Long strings are candidates, and so are whatever is assigned to a telling name such as
"password", passwords in addresses, tokens of three dotted parts and whole blocks of private
keys. Most of them are no secrets but numbers, checksums, identifiers, paths or
placeholders, so a forest of decision trees looks at each one's length, character
transitions, share of dictionary words and of usual letter pairs, file path and neighbouring words. It is trained on labelled findings: those of a team that has reviewed some, or a
built-in set that is made up from common formats.
"""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read

#: Long strings; an equals sign belongs to them only as padding at the end.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![^\s\"',;)]))?")
#: Private keys from their first to their last line, passwords in addresses, and dotted tokens.
_WHOLE = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:(?:[^-]|-(?!----))*-----END [A-Z0-9 ]+-----|(?:\s*[A-Za-z0-9+/=]{16,})*)"
    r"|://[^\s/:@\"']*:([^\s/@\"']+)@"
    r"|(?<![A-Za-z0-9_\-.])[A-Za-z0-9_\-]{16,}\.[A-Za-z0-9_\-]{10,}\.[A-Za-z0-9_\-]{10,}(?![A-Za-z0-9_\-])"
)
#: How keys of widespread services begin.
_ISSUED = re.compile(
    r"-----BEGIN|eyJ[\w\-]+\.|(?:AKIA|ASIA)[A-Z0-9]{16}$|AIza[\w\-]{35}$|gh[oprsu]_[A-Za-z0-9]{20,}|github_pat_\w{20,}|glpat-[\w\-]{20}|"
    r"npm_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[\w\-]{16,}"
)
_ADDRESS = re.compile(r"://[^\s/:@]*:$")
_NEAR = 48
_TELLING = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer", re.I)
_SIGN = re.compile("[=:]")
_NAMED = re.compile(rf"(?:{_TELLING.pattern})[\w.\-]*[\"'\]]*[ \t]*$", re.I)
#: An assigned value: all between quotes, or up to a space or the next parameter of an address.
_VALUE = re.compile(r"""[=>]?[ \t]*(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|((?:(?!&\w+=)[^\s"'])(?:(?!&\w+=)\S)*))""")
_HARMLESS = re.compile(r"sha\d*|md5|hash|commit|checksum|digest|revision|uuid|order|card|phone|invoice|isbn|example|version", re.I)
_ASSIGNED = re.compile(r"[=:]>?\s*[\"']?$")
_CODE = re.compile(r"[\w.]+[(\[]|[$<{]")
_TEST_PATH = re.compile(r"test|example|sample|fixture|lock|vendor", re.I)
#: Common English words and parts of identifiers.
_WORDS = re.compile(
    "about|after|back|base|before|build|change|class|config|count|data|default|error|event|file|first|from|group|have|"
    "index|item|last|list|main|make|model|name|number|other|page|path|point|report|request|result|service|state|table|"
    "test|that|there|this|time|type|update|user|value|version|view|when|with|world|your", re.I
)
#: The most frequent letter pairs of English text.
_PAIRS = frozenset(
    "al an ar as at be ce ch co de ea ed en er es ha he hi ic in io is it le li ll ma me nd ne ng nt of om on or ou ra re ri ro se si st te th ti to ur ve".split()
)


@dataclass(frozen=True)
class Finding:
    """A candidate with the text around it and, for training, whether it is a secret."""

    value: str
    before: str
    after: str = ""
    path: str = ""
    secret: bool = False


def describe(finding: Finding) -> list[float]:
    """The numbers that the forest decides on."""
    value = finding.value
    size = len(value)
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    low = value.lower()
    turns = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    return [
        size,
        kinds.count("9") / size,
        min(kinds.count("A"), kinds.count("a")) / size,
        kinds.count("-") / size,
        turns / size,
        len(set(low)) / min(size, 36),
        float(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None),
        sum(len(w) for w in _WORDS.findall(value)) / size,
        sum(low[k : k + 2] in _PAIRS for k in range(size - 1)) / size,
        float(value.count("/") > 1),
        float(_TEST_PATH.search(finding.path) is not None),
        float(_TELLING.search(finding.before) is not None),
        float(_HARMLESS.search(finding.before) is not None),
        float(_ASSIGNED.search(finding.before) is not None),
        float(finding.before.endswith(("\"", "'"))),
        float(_CODE.match(value) is not None),
        float(_ISSUED.match(value) is not None),
        float(_ADDRESS.search(finding.before) is not None and finding.after.startswith("@")),
    ]


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    """Values that are assigned to telling names."""
    last = 0
    for sign in _SIGN.finditer(text):
        at = sign.start()
        if at >= last and _NAMED.search(text[max(0, at - _NEAR) : at]):
            value = _VALUE.match(text, at + 1)
            if value:
                begin, end = value.span(value.lastindex)
                if value.lastindex == 3:
                    end = begin + len(value[3].rstrip("\"',;.)]}"))
                if end > begin:
                    last = end
                    yield begin, end


def _beside(spots: list[tuple[int, int]], more: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spots`` and those of ``more`` that overlap none of them; all are in order."""
    kept, k = [], 0
    for begin, end in more:
        while k < len(spots) and spots[k][1] <= begin:
            k += 1
        if k == len(spots) or spots[k][0] >= end:
            kept.append((begin, end))
    return sorted([*spots, *kept])


def candidates(text: str) -> list[tuple[int, int]]:
    """(begin, end) of the strings to judge, in order and without overlaps."""
    whole = [found.span(found.lastindex or 0) for found in _WHOLE.finditer(text)]
    return _beside(_beside(whole, _assigned(text)), (run.span() for run in CANDIDATE.finditer(text)))


def _findings(text: str, path: str, secret: str | None = None) -> list[Finding]:
    return [
        Finding(text[a:b], text[max(0, a - _NEAR) : a], text[b : b + _NEAR], path, text[a:b] == secret) for a, b in candidates(text)
    ]


def example_findings(count: int = 3000, seed: int = 3) -> list[Finding]:
    """Labelled findings made up from common formats; none of the values is a real secret."""
    pick = random.Random(seed)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def text(alphabet: str, size: int) -> str:
        return "".join(pick.choices(alphabet, k=size))

    def digest() -> str:
        return hashlib.sha256(str(pick.random()).encode()).hexdigest()[: pick.choice([32, 40, 64])]

    def password() -> str:
        value = [*text(letters[:52], pick.randint(4, 12)), *text("0123456789", pick.randint(1, 3)), *text("!&$%#@.*?-+", pick.randint(0, 3))]
        pick.shuffle(value)
        return "p" + "".join(value) + "7"

    def issued() -> str:
        """A key in the form of a widespread service."""
        dotted = ".".join(["eyJ" + text(letters, 17), *(text(letters + "-_", pick.randint(20, 90)) for _ in range(2))])
        lines = "\n".join(text(letters + "+/", 64) for _ in range(pick.randint(2, 12)))
        kind = pick.choice(["RSA ", "EC ", "OPENSSH ", ""])
        return pick.choice([
            "AKIA" + text("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16), "AIza" + text(letters, 35), "ghp_" + text(letters, 36), "glpat-" + text(letters, 20),
            "xoxb-" + text("0123456789", 11) + "-" + text(letters, 24), "npm_" + text(letters, 36), dotted, dotted,
            f"-----BEGIN {kind}PRIVATE KEY-----\n{lines}\n-----END {kind}PRIVATE KEY-----",
        ])

    names = ["token", "secret", "password", "api_key", "access_key", "client_secret", "auth_token", "TOKEN", "Password", "credentials"]
    plain = ["the", "of", "said", "see", "in", "at", "number", "from", "und", "les", "para"]
    harmless = ["commit", "sha256", "checksum", "order", "card", "uuid", "digest", "md5", "revision", "version"]
    identifiers = ["user", "data", "report", "service", "model", "table", "config", "request", "value", "update", "version"]
    found = []
    for _ in range(count):
        path = pick.choice(["src/app.py", "deploy/settings.yaml", "README.md", "tests/test_app.py", "package.lock", "", "", ""])
        lead = " ".join(pick.choices(plain, k=3))
        if pick.random() < 0.2:
            value = issued()
            found += _findings(f"{lead} {pick.choice(['', '', 'key ', 'id: ', 'use=', 'version '])}{value} {pick.choice(plain)}", path, value)
            continue
        if pick.random() < 0.1:
            real = pick.random() < 0.7
            value = pick.choice([password(), text(letters, pick.randint(8, 24))]) if real else pick.choice(["${PASSWORD}", "<password>", "{password}", "$PASS"])
            address = f"{pick.choice(['postgres', 'https', 'amqp', 'redis'])}://{pick.choice(['admin', 'app', '', 'user'])}:{value}@{pick.choice(identifiers)}.org/x"
            found += _findings(f"{lead} {address} {pick.choice(plain)}", path, value if real else None)
            continue
        if pick.random() < 0.5:
            value = pick.choice([
                digest, lambda: text(letters, pick.randint(20, 64)), lambda: text(letters + "+/", 40), lambda: text("0123456789abcdef", 32),
                lambda: text(letters[:52], pick.randint(8, 40)), password, password,
            ])()
            opening, closing = pick.choice([(" = \"", "\""), ("=", ""), (": ", ""), (": '", "'"), ("=\"", "\""), ("\": \"", "\"")])
            value = value.upper() if pick.random() < 0.15 else value
            found += _findings(f"{lead} {pick.choice(names)}{opening}{value}{closing} {pick.choice(plain)}", path, value)
            continue
        value = pick.choice([
            lambda: text("0123456789", pick.randint(16, 20)), digest, lambda: str(uuid.UUID(int=pick.getrandbits(128))),
            lambda: "_".join(pick.choices(identifiers, k=4)) + text("0123456789", 2), lambda: "/".join(pick.choices(identifiers, k=5)) + "1",
            lambda: text("0", 16) + "1", lambda: pick.choice("-_/").join(pick.choices(identifiers + plain, k=6)),
            lambda: text("abcdefghijklmnopqrstuvwxyz", pick.randint(16, 24)), lambda: pick.choice("-_=") * pick.randint(16, 60),
            lambda: ".".join("_".join(pick.choices(identifiers, k=4)) for _ in range(3)),
        ])()
        near = pick.choice([f"{pick.choice(harmless)} ", f"{pick.choice(harmless)}: ", f"{pick.choice(plain)} ", f"{pick.choice(plain)}, "])
        if pick.random() < 0.3:  # names of secrets also stand before placeholders, code and plain words
            value = pick.choice([
                "your_token_value_here_1", "example_user_data_0001", "0000000000000000", "None", "null", "str", "true", "required", "<password>",
                "${TOKEN}", "os.environ[\"TOKEN\"]", "get_token()", "config.value", "self.user", *plain, *identifiers,
            ])
            near = pick.choice(names) + pick.choice([" = ", ": ", "="] if len(value) < 16 else [" = \"", "="])
        found += _findings(f"{lead} {near}{value} {pick.choice(plain)}", path)
    return found


class Forest:
    """A random forest for two classes on a few numbers per row."""

    def __init__(self, rows: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 1) -> None:
        generator = np.random.default_rng(seed)
        self._trees = []
        for _ in range(trees):
            drawn = generator.integers(0, len(rows), len(rows))
            nodes: list[tuple[int, float, int, int, float]] = []
            self._grow(rows[drawn], label[drawn].astype(float), depth, generator, nodes)
            self._trees.append([np.array(column) for column in zip(*nodes, strict=True)])

    def _grow(self, rows, label, depth, generator, nodes) -> int:
        number = len(nodes)
        nodes.append((0, np.inf, number, number, float(label.mean())))
        if depth == 0 or len(label) < 4 or label.min() == label.max():
            return number
        best = (np.inf, 0, 0.0)
        for feature in generator.choice(rows.shape[1], max(1, round(rows.shape[1] ** 0.5)), replace=False):
            order = np.argsort(rows[:, feature], kind="stable")
            value, ones = rows[order, feature], np.cumsum(label[order])
            cut = np.flatnonzero(value[1:] > value[:-1])
            if len(cut):
                left, right = cut + 1.0, len(label) - cut - 1.0
                impure = ones[cut] * (1 - ones[cut] / left) + (ones[-1] - ones[cut]) * (1 - (ones[-1] - ones[cut]) / right)
                k = int(impure.argmin())
                if impure[k] < best[0]:
                    best = (impure[k], feature, (value[cut[k]] + value[cut[k] + 1]) / 2)
        if np.isfinite(best[0]):
            low = rows[:, best[1]] <= best[2]
            below = self._grow(rows[low], label[low], depth - 1, generator, nodes)
            above = self._grow(rows[~low], label[~low], depth - 1, generator, nodes)
            nodes[number] = (int(best[1]), float(best[2]), below, above, nodes[number][4])
        return number

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 in the leaves that each row falls into."""
        total = np.zeros(len(rows))
        for feature, cut, below, above, share in self._trees:
            at = np.zeros(len(rows), np.int64)
            while True:
                down = np.where(rows[np.arange(len(rows)), feature[at]] <= cut[at], below[at], above[at])
                if (down == at).all():
                    break
                at = down
            total += share[at]
        return total / len(self._trees)


def train(findings: Iterable[Finding] | None = None) -> Forest:
    """A forest fitted on labelled findings, by default the built-in ones."""
    findings = example_findings() if findings is None else list(findings)
    return Forest(np.array([describe(f) for f in findings], float), np.array([f.secret for f in findings]))


def find(text: str | None, forest: Forest, path: str = "", least: float = 0.5) -> list[tuple[int, int, float]]:
    """(begin, end, chance) of each secret in a text, in characters."""
    spots = candidates(text or "")
    if not spots:
        return []
    rows = [describe(Finding(text[a:b], text[max(0, a - _NEAR) : a], text[b : b + _NEAR], path)) for a, b in spots]
    return [(a, b, float(p)) for (a, b), p in zip(spots, forest.chance(np.array(rows, float)), strict=True) if p >= least]


def scan(docs: DataFrame, forest: Forest, path: str | None = None) -> DataFrame:
    """One row per secret: ``doc_id``, ``begin``, ``end`` (characters) and ``chance``.

    ``path`` names a column with file paths, if there is one. The values themselves are
    not returned. Null and empty texts hold no secret.
    """
    where = F.coalesce(F.col(path), F.lit("")) if path else F.lit("")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (doc_id, *spot)
                for doc_id, text, place in zip(batch["doc_id"].to_pylist(), batch["text"], batch["path"], strict=True)
                for spot in find(text.as_py(), forest, place.as_py())
            ]
            names = ["doc_id", "begin", "end", "chance"]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    # Every candidate is a long string, follows one of the signs or begins a block.
    texts = docs.filter(F.col("text").rlike(r"[=:]|-----BEGIN|[A-Za-z0-9+/_\-]{16}")).select(F.col("doc_id").cast("long"), "text", where.alias("path"))
    return texts.mapInArrow(run, "doc_id long, begin int, end int, chance double")


def redact(docs: DataFrame, forest: Forest, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay."""

    def clean(text: str | None) -> str | None:
        for begin, end, _ in reversed(find(text, forest)):
            text = text[:begin] + mark + text[end:]
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array((clean(t.as_py()) for t in batch["text"]), batch["text"].type))

    return docs.mapInArrow(run, docs.schema)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in all documents."""
    return scan(read(spark, folder, "documents"), train())
