"""Secret scan that reads source code and configuration as assignments.

Fixed patterns find credentials by their form. Beside them, a lexer turns assignments into
name-literal pairs, in any mix of prose, code and configuration: `name = "literal"`, typed names, JSON
and YAML pairs, YAML blocks, triple-quoted and joined strings, XML elements, and entries that give name
and value apart (`key="name" value="literal"`).

A name assigned from another name takes over its literal, over any number of steps and wherever the
other one is assigned, so `password = x` marks the literal of x. Names assigned inside a function are
seen there alone. A literal is scored by the words of the names it ends up in and by its own form.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import read_table

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# A name and an assignment sign; a type may stand between the name and a string.
_TARGET = re.compile(r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["']?[ \t]*"""
                     r"""(?::[^=:"'`\n,;(){}]++(?==[ \t]*\(?[rbfuRBFU]{0,2}["'`]))?(=>|:=|=(?!=)|:(?!:))[ \t]*""")
# Strings; the last two forms are for text in which a backslash escapes nothing.
_STRING = re.compile(r"""[rbfuRBFU]{0,2}(?:\"""(.*?)\"""|\'\'\'(.*?)\'\'\'|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'"""
                     r"""|`((?:[^`\\]|\\.)*+)`|"([^"\n]*+)"|'([^'\n]*+)')""", re.DOTALL)
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]]++""")
_PLUS = re.compile(r"\s*+\+\s*+")
_SPACE = re.compile(r"\s*+")
_BLOCK = re.compile(r"[|>][-+\d]{0,2}[ \t]*(?:#[^\n]*)?\r?\n")  # the mark of a YAML block
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)>([^<>]++)</")
_BETWEEN = re.compile(r"""["'\s,]*+""")  # from the name of an entry to its value
_FUNCTION = re.compile(r"^([ \t]*+)(?:(?:export|default|public|private|protected|static|async|pub)[ ]+)*+"
                       r"(?:def|function|func|fn|fun|sub)\b[^\n]*", re.MULTILINE)
# Values that stand for another one as a whole: ${NAME}, {{ name }}, {user}:{key}, <your-key>, $NAME,
# $user->key, a closing tag after a label, "loading...", "Enter your password". One repeated character
# needs no rule, as it has no variety.
_PLACEHOLDER = re.compile(r"""
    (?:(?:bearer|basic|token)[ ]+)?
    (?:(?:\$\{[^{}]*\}|\{\{[^{}]*\}\}|\{[a-z_][\w.]*\}|<[a-z][\w .-]*>|%\([a-z_]\w*\)s)[\s:;,.@/|_-]*+)++
    |\$(?:[a-z_]+|(?-i:[A-Z_][A-Z0-9_]*))(?:->\w+)*
    |</[a-z].*
    |[a-z ]+\.\.\.
    |(?:please[ ])?(?:enter|type|insert|choose|confirm|repeat|your)(?:[ ](?:a|an|the|your|new|old|current|api|access
        |private|secret|key|token|password|passphrase|credentials|here|again))+[.:!]?
    """, re.IGNORECASE | re.VERBOSE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

# Words of a target name that mark its value as secret, and pairs of words that do together.
SENSITIVE = {"password", "passwd", "passphrase", "pwd", "secret", "token", "apikey", "credential",
             "credentials"}
SENSITIVE_PAIRS = {("api", "key"), ("access", "key"), ("private", "key"), ("secret", "key"),
                   ("auth", "key"), ("encryption", "key"), ("signing", "key")}


def name_score(name: str) -> float:
    """1 for a name that says its value is secret, else 0."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    return float(bool(SENSITIVE.intersection(words) or SENSITIVE_PAIRS.intersection(zip(words, words[1:]))))


def literal_score(value: str) -> float:
    """From 0 to 1: 0 for short values and placeholders, higher with more varied characters."""
    if len(value) < 8 or _PLACEHOLDER.fullmatch(value):
        return 0.0
    shares = [n / len(value) for n in Counter(value).values()]
    return min(1.0, -sum(p * math.log2(p) for p in shares) / 3)


class Pair(NamedTuple):
    """A name, where its literal stands, the literal itself, and whether it may be another name."""

    at: int
    name: str
    start: int
    end: int
    value: str
    bare: bool


def _string(text: str, at: int) -> tuple[int, int, str, int] | None:
    """(start, end, value, where to go on) of a string and those joined to it by + or in parentheses."""
    group = text.startswith("(", at)
    part = _STRING.match(text, _SPACE.match(text, at + 1).end() if group else at)
    if part is None:
        return None
    start, values = part.start(part.lastindex), []
    while part:
        values.append(part[part.lastindex])
        end, after = part.end(part.lastindex), part.end()
        joint = _PLUS.match(text, after) or (_SPACE.match(text, after) if group else None)
        part = joint and _STRING.match(text, joint.end())
    return start, end, "".join(values), after


def _block(text: str, at: int, margin: int) -> tuple[int, int] | None:
    """Where the lines from `at` on stand that are indented by more than `margin`."""
    start = end = None
    while at < len(text):
        stop = text.find("\n", at) % (len(text) + 1)
        line = text[at:stop]
        if line.strip():
            indent = len(line) - len(line.lstrip())
            if indent <= margin:
                break
            start, end = start or at + indent, at + len(line.rstrip())
        at = stop + 1
    return start and (start, end)


def pairs(text: str) -> list[Pair]:
    """The name-literal pairs of a text, in order."""
    found, at = [], 0
    while target := _TARGET.search(text, at):
        name, at = target[1], target.end()
        if string := _string(text, at):
            start, end, value, at = string
            found.append(Pair(target.start(), name, start, end, value, False))
        elif target[2] == ":" and (mark := _BLOCK.match(text, at)):
            margin = target.start() - text.rfind("\n", 0, target.start()) - 1
            if block := _block(text, mark.end(), margin):
                found.append(Pair(target.start(), name, *block, text[slice(*block)], False))
            at = mark.end()
        elif bare := _BARE.match(text, at):
            found.append(Pair(target.start(), name, *bare.span(), bare[0], True))
            # The word may be the target of the next pair, as in `note: password = ...`.
            following = _TARGET.match(text, at)
            at = at if following and following.end() >= bare.end() else bare.end()
    for i in range(len(found) - 1, 0, -1):
        label, pair = found[i - 1], found[i]
        if pair.name.lower() == "value" and label.name.lower() in ("key", "name") and (
                _BETWEEN.match(text, label.end).end() == pair.at):
            found[i] = pair._replace(name=label.value)
    if "</" in text:
        found += [Pair(m.start(), m[1], *m.span(2), m[2], False) for m in _ELEMENT.finditer(text)]
        found.sort()
    return found


def _scopes(text: str, found: list[Pair]) -> list[tuple[int, ...]]:
    """For each pair the functions around it, outermost first, as the places where they begin."""
    functions = []
    for head in _FUNCTION.finditer(text):
        # Up to the next line that is indented no deeper, brackets that belong to the head aside.
        rest = re.compile(r"^[ \t]{0,%d}(?![\s){\]])" % len(head[1]), re.MULTILINE).search(text, head.end())
        functions.append((head.start(), rest.start() if rest else len(text)))
    scopes, around, following = [], [], 0
    for pair in found:
        while following < len(functions) and functions[following][0] <= pair.at:
            while around and around[-1][1] <= functions[following][0]:
                around.pop()
            around.append(functions[following])
            following += 1
        while around and around[-1][1] <= pair.at:
            around.pop()
        scopes.append(tuple(start for start, _ in around))
    return scopes


def assigned_literals(text: str, least: float = 0.7) -> list[tuple[int, int]]:
    """Where the literals stand whose names, or names they are passed on to, are sensitive."""
    found = pairs(text)
    sensitive = [i for i, pair in enumerate(found) if name_score(pair.name)]
    if not sensitive:
        return []
    scopes = _scopes(text, found)
    assigned = defaultdict(list)
    for i, pair in enumerate(found):
        assigned[scopes[i], pair.name].append(i)

    def source(i: int) -> int | None:
        """The pair that gives the name in pair i its value: the last one before, else the next."""
        for depth in range(len(scopes[i]), -1, -1) if found[i].bare else ():
            places = assigned.get((scopes[i][:depth], found[i].value), ())
            at = bisect_left(places, i)
            others = [*places[max(0, at - 1):at], *(j for j in places[at:at + 2] if j != i)]
            if others:
                return others[0]
        return None

    origin: dict[int, int] = {}
    spans = set()
    for i in sensitive:
        path, at = [], i
        while at is not None and at not in origin:
            origin[at] = at  # names that only refer to each other end here
            path.append(at)
            at = source(at)
        last = origin[path[-1] if at is None else at]
        origin.update(dict.fromkeys(path, last))
        literal = found[last]
        if (literal.start, literal.end) not in spans and literal_score(literal.value) >= least:
            spans.add((literal.start, literal.end))
    return sorted(spans)


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start, then kind in the order of KINDS."""
    low = text.lower()
    spans = []
    if any(w in low for w in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if any(w in low for w in ("pass", "pwd", "secret", "token", "key", "credential")):  # every sensitive name has one
        spans += [(*span, "literal") for span in assigned_literals(text)]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


@F.arrow_udf(T.ArrayType(T.StructType().add("start", "long").add("end", "long").add("kind", "string")))
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(x or "")]
                     for x in texts.to_pylist()], pa.list_(kind))


def with_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `secrets`, an array of (start, end, kind); empty for null and clean texts."""
    return docs.withColumn("secrets", _spans("text"))


@F.arrow_udf(T.StringType())
def _redact(texts: pa.Array) -> pa.Array:
    def one(text):
        if text is None:
            return None
        parts, at = [], 0
        for start, end, _ in secret_spans(text):
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return pa.array([one(x) for x in texts.to_pylist()], pa.string())


def redacted(docs: DataFrame) -> DataFrame:
    """`docs` with `[secret]` in place of every secret; a column n_chars follows the new text."""
    out = docs.withColumn("text", _redact("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by fixed pattern, a digest of those spans, and all spans."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind != "literal")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
