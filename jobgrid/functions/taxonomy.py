"""Skill taxonomy: rules from the `skill_rules` table compiled into one regex per skill.

The taxonomy is configuration (one row per pattern, a few hundred rows at most), so it is read
once at plan time, size-checked, and turned into literal regular expressions. Literal patterns
compile once per task and run inside whole-stage codegen; nothing is evaluated in Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col

# Word characters in Python's Unicode sense: letters, digits and underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"


_META = set(".^$*+?()[]{}|\\")


def required_literal(pattern: str) -> str | None:
    """A substring every match of `pattern` must contain, or None when unsure.

    Only simple patterns are analysed (no groups, classes, alternation or escapes); a char
    followed by ? or * is optional, and ., ^, $ and quantifiers end a literal run.
    """
    if set(pattern) & set("|()[]{}\\"):
        return None
    chunks, cur = [], ""
    for ch in pattern:
        if ch in "?*":
            cur = cur[:-1]
            chunks.append(cur)
            cur = ""
        elif ch == "+":
            chunks.append(cur)
            cur = ""
        elif ch in ".^$":
            chunks.append(cur)
            cur = ""
        else:
            cur += ch
    chunks.append(cur)
    best = max(chunks, key=len)
    return best or None


def _is_literal(pattern: str) -> bool:
    return not (set(pattern) & _META)


@dataclass(frozen=True)
class Skill:
    name: str
    position: int
    category: str | None
    is_domain: bool
    patterns: tuple = field(default_factory=tuple)  # (pattern, whole_word) pairs

    @property
    def regex(self) -> str:
        """One Java regex for the skill.

        (?d): '.' matches everything except a line feed; (?U) is added only when a pattern uses
        escapes such as \\s or \\b, so they take their Unicode meaning. Whole-word patterns
        must have no word character directly on either side; for a plain literal the check
        follows the literal, so the regex starts with a literal and Java's fast substring search
        applies.
        """
        parts = []
        for pattern, whole_word in self.patterns:
            if not whole_word:
                parts.append(f"(?:{pattern})")
            elif _is_literal(pattern):
                parts.append(f"{pattern}(?<!{_WORD_CHAR}{pattern})(?!{_WORD_CHAR})")
            else:
                parts.append(rf"(?<!{_WORD_CHAR})(?:{pattern})(?!{_WORD_CHAR})")
        flags = "(?dU)" if any("\\" in p for p, _ in self.patterns) else "(?d)"
        return flags + "|".join(parts)

    @property
    def literals(self) -> list[str] | None:
        """One required substring per pattern; None when some pattern has none."""
        out = []
        for pattern, _ in self.patterns:
            lit = required_literal(pattern)
            if lit is None:
                return None
            out.append(lit)
        return out

    def matches(self, lowered: Column) -> Column:
        """Boolean column: the skill occurs in already-lowered text.

        A cheap `contains` on each pattern's required literal guards the regex, so most rows
        never run it.
        """
        hit = lowered.rlike(self.regex)
        lits = self.literals
        if not lits:
            return hit
        guard = None
        for lit in dict.fromkeys(lits):
            term = lowered.contains(lit)
            guard = term if guard is None else (guard | term)
        return guard & hit


def load_taxonomy(rules: DataFrame) -> list[Skill]:
    """Read the rule table into an ordered skill list (dictionary order = position, rule_id)."""
    rows = (rules.select("rule_id", "skill", "position", "category", "pattern", "whole_word",
                         "is_domain").collect())
    by_skill: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: (r["position"], r["rule_id"])):
        entry = by_skill.setdefault(r["skill"], {
            "position": r["position"], "category": r["category"], "is_domain": False,
            "patterns": []})
        entry["patterns"].append((r["pattern"], bool(r["whole_word"])))
        entry["is_domain"] = entry["is_domain"] or bool(r["is_domain"])
    skills = [Skill(name, e["position"], e["category"], e["is_domain"], tuple(e["patterns"]))
              for name, e in by_skill.items()]
    return sorted(skills, key=lambda s: (s.position, s.name))


def skills_in(text, taxonomy: list[Skill]) -> Column:
    """Array of the skills whose patterns occur in the lowered text, in dictionary order.

    NULL or empty text gives an empty array. `array_except` with a NULL drops the misses and
    stays inside whole-stage codegen (a lambda filter would not).
    """
    lowered = F.lower(F.coalesce(col(text), F.lit("")))
    hits = [F.when(s.matches(lowered), F.lit(s.name)) for s in taxonomy]
    if not hits:
        return F.array().cast("array<string>")
    return F.array_except(F.array(*hits), F.array(F.lit(None).cast("string")))


def domain_skills(taxonomy: list[Skill]) -> list[str]:
    return [s.name for s in taxonomy if s.is_domain]
