"""PII detection and redaction using only SQL expressions.

Strict rules detect the base spans. High-recall generators then propose additional, overlapping
candidates, which are scored on format and context by boosted trees and filtered with a calibrated
threshold per PII type. The trees are compiled into the same expression, so each text is processed
within its row, with no Python UDF or shuffle.
"""
