"""Generate unique, keyed surrogates that preserve an entity's kind, format, script and gender.

Candidates are derived from an HMAC of the entity, so they cannot be traced back without the key. If a
candidate collides with a value detected in the corpus or another entity's surrogate, the next is tried.
"""

import hashlib
from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    min_by,
    overlay,
    pmod,
    regexp_extract,
    repeat,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.corpus import get_shuffle_partitions, stored
from tillbook.llm.pii.checksums import iban_check_digits, luhn_check_digit
from tillbook.llm.pii.names import FEMALE, MALE, SCRIPTS, Script

ENTITY_KEY = ["kind", "identity"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]
_ATTEMPTS_PER_PASS = 4
# After this many collisions, treat the format as exhausted and widen it by one character or syllable.
_ATTEMPTS_PER_WIDTH = 12
_NAME_LIST_ATTEMPTS = 6
_MAX_ATTEMPTS = 200


class SurrogatesExhaustedError(RuntimeError):
    """Raised when the corpus has so many values of one kind that no unused surrogate can be found."""


def _hmac(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`, keyed with the SHA-256 digest of `key`."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def _choose_by_hash(options: Column | list[str], *hash_inputs: Column) -> Column:
    options = (
        split(lit(" ".join(options)), " ") if isinstance(options, list) else options
    )
    return get(options, pmod(xxhash64(*hash_inputs), size(options)).cast("int"))


def _randomise_characters(
    value: Column, seed: Column, is_hex: Column | None = None
) -> Column:
    """Replace digits and letters pseudorandomly, preserving punctuation, supported scripts and Latin case."""
    alphabets = {
        "[0-9]": digits,
        r"[\p{Ll}&&\p{IsLatin}]": ascii_lowercase,
        r"[\p{Lu}&&\p{IsLatin}]": ascii_uppercase,
    }
    alphabets |= {
        rf"\p{{Is{script.name}}}": script.consonants + script.vowels
        for script in SCRIPTS
    }
    alphabets |= {r"\p{L}": ascii_lowercase}

    def replace_character(character: Column, index: Column) -> Column:
        cases = [
            when(character.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets.items()
        ]
        if is_hex is not None:
            cases[:0] = [
                when(is_hex & lit(letters).contains(character), letters)
                for letters in ("abcdef", "ABCDEF")
            ]
        return _choose_by_hash(split(coalesce(*cases, character), ""), seed, index)

    return array_join(transform(split(value, ""), replace_character), "")


def _generate_name(
    identity: Column, gender: Column, seed: Column, attempt: Column, extra_width: Column
) -> Column:
    """Generate a given name of the same gender (listed first, then synthetic) or a synthetic family name."""

    def generate_for_script(script: Script) -> Column:
        def choose_letter(index: Column) -> Column:
            return _choose_by_hash(
                split(
                    when(index % 2 == 0, script.consonants).otherwise(script.vowels), ""
                ),
                seed,
                index,
            )

        def choose_by_gender(
            options: dict[str, list[str]], is_female: Column
        ) -> Column:
            return when(is_female, _choose_by_hash(options[FEMALE], seed)).otherwise(
                _choose_by_hash(options[MALE], seed)
            )

        stem = array_join(
            transform(sequence(lit(0), 4 + 2 * extra_width), choose_letter), ""
        )
        family_ending = choose_by_gender(
            script.family_endings, identity.rlike(script.female_family_name)
        )
        return (
            when(gender.isNull(), concat(stem, family_ending))
            .when(
                attempt < _NAME_LIST_ATTEMPTS,
                lower(choose_by_gender(script.given_names, gender == FEMALE)),
            )
            .otherwise(
                concat(stem, choose_by_gender(script.given_endings, gender == FEMALE))
            )
        )

    return coalesce(
        *(
            when(
                identity.rlike(rf"^\p{{Is{script.name}}}"), generate_for_script(script)
            )
            for script in SCRIPTS
        )
    )


def _generate_ipv4(identity: Column, seed: Column, extra_width: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless the format has been widened."""

    def generate_octet(octet: Column, index: Column) -> Column:
        width = when(extra_width == 0, length(octet))
        low = when(width == 3, 100).when(width == 2, 10).otherwise(1)
        high = (
            when(width == 1, 10)
            .when(width == 2, 100)
            .when(index == 0, 224)
            .otherwise(255)
        )
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split(identity, r"\."), generate_octet), ".")


def _generate_candidate(key: str) -> Column:
    """Generate a normalised candidate surrogate from an entity's `seed` for one `attempt`."""
    kind, identity, seed, attempt = map(col, ["kind", "identity", "seed", "attempt"])
    extra_width = floor(attempt / _ATTEMPTS_PER_WIDTH).cast("int")
    padding = repeat(lit("0"), extra_width)

    def randomise_substring(start: int, end_trim: int = 0) -> Column:
        substring = substr(
            identity, lit(start + 1), length(identity) - start - end_trim
        )
        return _randomise_characters(concat(substring, padding), seed)

    # Addresses with the same domain share a surrogate domain. The top-level domain is preserved.
    local_part = substring_index(identity, "@", 1)
    domain = regexp_extract(identity, r"@.*\.", 0)
    email = concat(
        _randomise_characters(concat(local_part, padding), seed),
        _let(
            _hmac(key, domain),
            lambda domain_seed: _randomise_characters(domain, domain_seed),
        ),
        substring_index(identity, ".", -1),
    )
    country = F.substring(identity, 1, 2)
    network_digit = F.substring(identity, 1, 1)
    # Area codes and exchange codes cannot start with 0 or 1.
    phone = reduce(
        lambda number, pos: overlay(
            number, _choose_by_hash([*"23456789"], seed, lit(-pos)), pos
        ),
        (1, 4),
        randomise_substring(0),
    )
    candidates_by_kind = {
        "name": _generate_name(identity, col("gender"), seed, attempt, extra_width),
        "email": email,
        "phone": phone,
        "card": _let(
            concat(network_digit, randomise_substring(1, 1)),
            lambda payload: concat(payload, luhn_check_digit(payload)),
        ),
        "iban": _let(
            randomise_substring(4),
            lambda account: concat(
                country, iban_check_digits(country, account), account
            ),
        ),
        "ipv4": _generate_ipv4(identity, seed, extra_width),
    }
    fallback = _randomise_characters(concat(identity, padding), seed, col("is_hex"))
    return coalesce(
        *(
            when(kind == name, candidate)
            for name, candidate in candidates_by_kind.items()
        ),
        fallback,
    )


def derive_key_from_entities(entities: DataFrame) -> str:
    """Derive a deterministic key that can only be reproduced from the full set of entities in the corpus."""
    digest = sha2(concat_ws(":", *ENTITY_KEY), 256)
    key_parts = (
        bit_xor(conv(F.substring(digest, 1 + 16 * i, 15), 16, 10).cast("bigint"))
        for i in range(4)
    )
    return repr(tuple(entities.agg(*key_parts).first()))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct entity (`kind`, `identity`, `gender`).

    Each pass generates a few candidates per unassigned entity and allocates each unused candidate to one
    entity, which keeps the one with the lowest attempt number. Nearly all are assigned in the first pass.
    """
    seed = _hmac(key, concat_ws(":", "kind", "attempt", "identity"))
    candidate = _generate_candidate(key)
    reserved = entities.select("kind", col("identity").alias("surrogate"))
    unassigned = entities.withColumn(
        "is_hex", col("identity").rlike("^[0-9A-Fa-f:-]+$")
    )
    assignments = []

    for first_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_PASS):
        attempts = explode(
            sequence(lit(first_attempt), lit(first_attempt + _ATTEMPTS_PER_PASS - 1))
        )
        candidates = stored(
            unassigned.repartition(get_shuffle_partitions(unassigned), *ENTITY_KEY)
            .withColumn("attempt", attempts)
            .withColumn("seed", seed)
            .select(*ENTITY_KEY, "attempt", candidate.alias("surrogate"))
        )
        deduplicated = candidates.groupBy(_SURROGATE_COLUMNS).agg(
            F.min(struct("attempt", "identity")).alias("winner")
        )
        available = deduplicated.join(reserved, _SURROGATE_COLUMNS, "left_anti").select(
            *_SURROGATE_COLUMNS, "winner.*"
        )
        assignments.append(
            stored(
                available.groupBy(ENTITY_KEY).agg(
                    min_by("surrogate", "attempt").alias("surrogate")
                )
            )
        )
        unassigned = stored(unassigned.join(assignments[-1], ENTITY_KEY, "left_anti"))
        if unassigned.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assignments[-1].select(_SURROGATE_COLUMNS))
    raise SurrogatesExhaustedError(
        f"no unused stand-in of the kind {unassigned.first().kind} after {_MAX_ATTEMPTS} tries"
    )
