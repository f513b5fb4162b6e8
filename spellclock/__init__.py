"""Spark jobs for studying how spelling in short posts changes over the day."""

from spellclock.rules import MatchRules, StudyRules

__all__ = ["MatchRules", "StudyRules"]
