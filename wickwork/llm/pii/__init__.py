"""Replace personal data with keyed surrogates of the same type, gender, script and format."""

from wickwork.llm.pii.replacement import assign_surrogates, pseudonymize

__all__ = ["assign_surrogates", "pseudonymize"]
