"""Secret scan with multipart credential linking.

Strong findings stand on their own: assigned passwords and tokens, cloud
access ids and long hexadecimal keys. Weak ones (a user name, a bare
high-entropy string, a service address) are common in clean text and are
reported only where complementary parts meet: the scan joins the intervals of
identifiers, secrets and endpoints that lie in one scope, a paragraph, within
REACH characters of each other.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_texts, table

REACH = 300
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
IDENTIFIER = re.compile(r"""(?ai:user(?:name|_id)?|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]{3,})""")
ENDPOINT = re.compile(r"(?ai:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[A-Za-z0-9._-]+(?::\d+)?")
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*\d)(?=[0-9A-Z+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER_HINTS = ("user", "login", "account", "client_id", "access_key_id")


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of findings that need no other part."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def linked_spans(text: str, strong: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Weak findings whose complementary parts lie in the same scope."""
    lower = text.lower()
    weak = []
    if any(word in lower for word in IDENTIFIER_HINTS):
        weak += [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        weak += [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    if not weak and not any(kind == "access" for _, _, kind in strong):
        return []
    taken = sorted((s, e) for s, e, _ in [*strong, *weak])
    for m in KEY.finditer(text):
        at = bisect_left(taken, (m.end(), 0)) - 1
        if at < 0 or taken[at][1] <= m.start():
            weak.append((m.start(), m.end(), "key"))
    scopes = [m.start() for m in re.finditer(r"\n\s*\n", text)]
    places: dict[str, list[tuple[int, int]]] = {"id": [], "secret": [], "endpoint": []}
    part = {"access": "id", "identifier": "id", "assign": "secret", "hex": "secret", "key": "secret",
            "endpoint": "endpoint"}
    for start, _, kind in sorted([*strong, *weak]):
        places[part[kind]].append((bisect_right(scopes, start), start))

    def meets(what: str, start: int) -> bool:
        scope = bisect_right(scopes, start)
        at = bisect_left(places[what], (scope, start - REACH))
        return at < len(places[what]) and places[what][at] <= (scope, start + REACH)

    needs = {"identifier": lambda s: meets("secret", s), "key": lambda s: meets("id", s),
             "endpoint": lambda s: meets("id", s) and meets("secret", s)}
    return [(s, e, kind) for s, e, kind in weak if needs[kind](s)]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts of strong findings, a digest of their
    spans and every span as ``kind:start:end`` in code points.

    A null text counts as empty; repeated rows give repeated results; other
    columns are not read.
    """
    def make():
        def scan(texts):
            counts, digests, spans = {k: [] for k in KINDS[:3]}, [], []
            for t in texts:
                t = t or ""
                strong = strong_spans(t)
                for kind in counts:
                    counts[kind].append(sum(k == kind for _, _, k in strong))
                digests.append(hashlib.sha256(_joined(strong).encode()).hexdigest())
                spans.append(_joined(strong + linked_spans(t, strong)))
            return [*counts.values(), digests, spans]
        return scan
    return map_texts(documents, text, [id_column],
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", make)


def redact(text: str | None) -> str | None:
    """The text with every reported span replaced by ``[kind]``."""
    if not text:
        return text
    strong = strong_spans(text)
    parts, at = [], 0
    for start, end, kind in sorted(strong + linked_spans(text, strong)):
        if end > at:
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = end
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with secrets in the text masked."""
    keep = [c for c in documents.columns if c != text]
    return map_texts(documents, text, keep, "`__clean` string", lambda: lambda texts: [[redact(t) for t in texts]]) \
        .select(*[F.col("__clean").alias(text) if c == text else F.col(f"`{c}`") for c in documents.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every whole text of the documents table."""
    return scan_secrets(table(spark, folder, "documents"))
