"""Replace personally identifiable information (PII) with realistic surrogates using only built-in Spark functions.

`detection` finds PII mentions, `surrogates` generates a replacement per entity, and `rewriting` applies them to the text.
"""
