"""Detect PII and secrets in text.

A *mention* is a matched text span. It contains one *value* to replace (one per word for names), each
preceded by a *lead*, a preserved prefix such as `password=`, `+44 ` or `Mrs. `. A value's *identity* is
its normalised form, so `(274) 555-0100` and `274.555.0100` resolve to the same entity.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tillbook.llm.corpus import document_key
from tillbook.llm.pii.checksums import is_valid_card, is_valid_iban
from tillbook.llm.pii.names import FEMALE, MALE, PARTICLES, SCRIPTS, TITLES


class IdentifierPattern(NamedTuple):
    kind: str
    lead: str
    value: str


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


# Exclude letters from caseless scripts, which do not put spaces around numbers or addresses.
_ALNUM = r"\p{Lu}\p{Ll}0-9"
_START = rf"(?<![{_ALNUM}])"
_END = rf"(?![{_ALNUM}])"
_EMAIL_LOCAL_PART_TAIL = rf"[{_ALNUM}._%+-]{{0,63}}+@"
_NO_MORE_DIGITS = r"(?![.-]?\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
_SECRET_NAME = r"""(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
_SECRET = r"""[^\s"',;]{5,}[^\s"',;.)]"""
_BASE64 = "A-Za-z0-9+/="

# Supported identifier formats in priority order. The first match takes precedence.
IDENTIFIER_PATTERNS = [
    IdentifierPattern(
        "email",
        "",
        rf"[{_ALNUM}]{_EMAIL_LOCAL_PART_TAIL}(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
    ),
    IdentifierPattern("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    IdentifierPattern(
        "secret",
        "gh[pousr]_|xox[abps]-|sk[-_](?:live_|test_)?|Bearer ",
        r"[A-Za-z0-9][\w.+/=-]{18,}[A-Za-z0-9]",
    ),
    IdentifierPattern(
        "secret",
        rf"""{_SECRET_NAME} ?= ?["']?""",
        rf"""(?=[^\s"',;]*?[A-Za-z0-9]){_SECRET}""",
    ),
    IdentifierPattern(
        "secret", rf"""{_SECRET_NAME}: ?["']?""", rf"""(?=[^\s"',;]*?\d){_SECRET}"""
    ),
    IdentifierPattern(
        "secret", "", r"eyJ[\w-]{8,4096}+\.[\w-]{8,}+\.[\w-]{15,}[A-Za-z0-9]"
    ),
    IdentifierPattern(
        "secret",
        r"BEGIN (?:[A-Z]{2,12} )?PRIVATE KEY-----\r?\n",
        rf"[{_BASE64}\r\n]{{39,}}[{_BASE64}]",
    ),
    IdentifierPattern(
        "iban", "", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}\d)?"
    ),
    IdentifierPattern(
        "card",
        "",
        r"[2-9]\d{3}(?:[ -]\d{4}){3}|3[47]\d\d[ -]\d{6}[ -]\d{5}|[2-6]\d{12,18}|[7-9]\d{15}",
    ),
    IdentifierPattern("ssn", "", rf"\d{{3}}-\d\d-\d{{4}}{_NO_MORE_DIGITS}"),
    IdentifierPattern("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    IdentifierPattern(
        "phone",
        r"(?:\+?1[ .-]?)?",
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{_NO_MORE_DIGITS}",
    ),
    IdentifierPattern(
        "phone",
        rf"{_COUNTRY_CODE}[ .-]?(?:\(0\) ?)?",
        rf"\(?\d(?:[ .()-]{{0,2}}\d){{6,11}}{_NO_MORE_DIGITS}",
    ),
    IdentifierPattern(
        "phone",
        "0",
        rf"[1-9](?:(?:[ .]\d\d){{4}}|\d{{0,3}}[ /-]\d{{3,4}}[ -]?\d{{3,4}}){_NO_MORE_DIGITS}",
    ),
    IdentifierPattern("mac", "", rf"{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?!:{_HEX})"),
    IdentifierPattern(
        "ipv6",
        "",
        rf"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
    ),
]
# Kinds that are normalised to letters and digits only, ignoring separators.
GROUPED_KINDS = ["iban", "card", "ssn", "phone", "mac"]

_LETTERS = "".join(rf"\p{{Is{script.name}}}" for script in SCRIPTS)
_TITLE = _any_of(title for titles in TITLES.values() for title in titles) + r"\.? "
_GIVEN_NAME = _any_of(
    name
    for script in SCRIPTS
    for names in script.given_names.values()
    for name in names
)
_NAME_WORD = rf"(?!{_TITLE})(?:O['’]|Ma?c)?[\p{{Lu}}&&[{_LETTERS}]]\p{{Ll}}{{1,40}}+(?!{_EMAIL_LOCAL_PART_TAIL})"
_NEXT_NAME_WORD = rf"(?:-| (?:\p{{Lu}}\. |{_any_of(PARTICLES)} )?){_NAME_WORD}"
# Match a standalone given name only mid-sentence, where capitalisation indicates a proper noun.
_PERSON = _any_of(
    [
        rf"(?:{_TITLE}){{1,3}}{_NAME_WORD}(?:{_NEXT_NAME_WORD}){{0,2}}",
        rf"(?=\p{{Lu}}\p{{Ll}}++{_NEXT_NAME_WORD}){_GIVEN_NAME}(?:{_NEXT_NAME_WORD}){{1,2}}",
        rf"(?=\p{{Lu}})(?<=[\p{{Ll}},] ){_GIVEN_NAME}",
    ]
)
_WORD_IN_NAME = r"(?:O['’])?\p{Lu}[\p{Lu}\p{Ll}]+"
_ANY_MENTION = "|".join(
    [
        *(f"(?:{pattern.lead})(?:{pattern.value})" for pattern in IDENTIFIER_PATTERNS),
        _PERSON,
    ]
)
# Most words are plain lowercase, so skip them before trying any pattern.
_MENTION_PATTERN_PREFIX = rf"{_START}(?![a-zß-ÿ]++[.,]?\s(?!=))(?:{_ANY_MENTION}"


def mention_pattern(known_names: Column) -> Column:
    """Build a regex matching all mentions in a document, including standalone occurrences of `known_names`."""
    return concat(lit(_MENTION_PATTERN_PREFIX), known_names, lit(f"){_END}"))


def _classify_identifier(mention: Column) -> Column:
    """Return an identifier's `kind` and `lead` as a struct, or null for a name."""
    cases = []
    for kind, lead_pattern, value_pattern in IDENTIFIER_PATTERNS:
        full_pattern = f"^({lead_pattern})(?:{value_pattern})$"
        parsed = struct(
            lit(kind).alias("kind"),
            regexp_extract(mention, full_pattern, 1).alias("lead"),
        )
        cases.append(when(mention.rlike(full_pattern), parsed))
    return coalesce(*cases)


def _extract_titles(mention: Column) -> Column:
    return regexp_extract(mention, f"^(?:{_TITLE})*", 0)


def _extract_name_words(mention: Column) -> Column:
    return regexp_extract_all(
        substr(mention, length(_extract_titles(mention)) + 1), lit(_WORD_IN_NAME), 0
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per `mention`, with its document `key` and its index in the document, `mention_no`.

    Once a person's name is detected, each of its words is also matched elsewhere in the same document.
    These `known_names` are set only on the document's first mention.
    """
    first_pass = regexp_extract_all("text", mention_pattern(lit("")), 0)
    person_mentions = F.filter(
        "found", lambda mention: mention.rlike(f"^(?:{_PERSON}|{_GIVEN_NAME})$")
    )
    name_words = array_distinct(
        flatten(transform(person_mentions, _extract_name_words))
    )
    known_names = array_join(
        transform(name_words, lambda word: concat_ws("|", lit(""), word, upper(word))),
        "",
    )
    second_pass = regexp_extract_all("text", mention_pattern(col("known_names")), 0)
    mentions = when(col("known_names") == "", col("found")).otherwise(second_pass)
    return (
        docs.select(document_key().alias("key"), "text", first_pass.alias("found"))
        .withColumn("known_names", known_names)
        .select(
            "key", "known_names", posexplode(mentions).alias("mention_no", "mention")
        )
        .withColumn("known_names", when(col("mention_no") == 0, col("known_names")))
    )


def _given_name_gender(
    word: Column, titles: Column, is_first_of_several: Column
) -> Column:
    """Infer a given name's gender from the name lists, falling back to its title. Return null for family names."""
    name_cases, title_cases = [], []
    for gender in (FEMALE, MALE):
        names = [
            name.lower() for script in SCRIPTS for name in script.given_names[gender]
        ]
        name_cases.append(when(word.isin(names), gender))
        title_cases.append(
            when(
                is_first_of_several
                & titles.rlike(rf"(?<!\S){_any_of(TITLES[gender])}\.? "),
                gender,
            )
        )
    return coalesce(*name_cases, *title_cases)


def split_mentions(mentions: DataFrame) -> DataFrame:
    """Explode mentions into one row per value, with `value_no`, `lead`, `value`, `kind`, `identity` and `gender`.

    Card numbers and IBANs that fail checksum validation are treated as false positives and get a null `kind`.
    """
    mention, kind, value, identity = map(col, ["mention", "kind", "value", "identity"])
    is_name = kind == "name"
    after_lead = substr(mention, length("first_lead") + 1)
    values = when(is_name, _extract_name_words(mention)).otherwise(array(after_lead))
    separator = get(split(after_lead, _WORD_IN_NAME), "value_no")
    is_first = col("value_no") == 0
    canonical = (
        when(kind.isin(GROUPED_KINDS), lower(regexp_replace(value, "[^A-Za-z0-9]", "")))
        .when(kind == "secret", value)
        .otherwise(lower(value))
    )
    has_valid_checksum = when(kind == "card", is_valid_card(identity)).when(
        kind == "iban", is_valid_iban(identity)
    )
    gender = _given_name_gender(
        identity, col("first_lead"), is_first & (size("values") > 1)
    )
    return (
        mentions.withColumn("form", _classify_identifier(mention))
        .withColumn("kind", coalesce("form.kind", lit("name")))
        .withColumn("first_lead", coalesce("form.lead", _extract_titles(mention)))
        .withColumn("values", values)
        .select("*", posexplode_outer("values").alias("value_no", "value"))
        .withColumn("identity", canonical)
        .select(
            *mentions.drop("mention").columns,
            "value_no",
            when(is_first, col("first_lead")).otherwise(separator).alias("lead"),
            "value",
            when(has_valid_checksum.otherwise(True), kind).alias("kind"),
            "identity",
            when(is_name, gender).alias("gender"),
        )
    )
