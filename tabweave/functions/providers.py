"""Fake data providers for string fields: built-in column expressions or custom Python callables."""

from __future__ import annotations

import inspect
import random
import string
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, get, initcap, lit, pandas_udf

from tabweave.functions.columns import texts
from tabweave.functions.draws import uniform_int

# Vocabulary for the default provider.
WORDS = """
    acorn amber anchor apple arrow autumn badge bamboo basket beacon berry blanket breeze bridge brook button
    cabin candle canyon carpet castle cellar cherry circle cloud clover comet copper coral cotton crystal daisy
    desert dolphin dragon eagle ember engine falcon feather fern field flame forest fountain garden ginger glacier
    granite hammer harbour harvest hazel honey island ivory jacket jungle kettle ladder lagoon lantern lemon linen
    magnet maple marble meadow mirror mountain needle ocean olive orchard otter paddle pebble pepper pillow planet
    pocket prairie quartz rabbit ribbon river rocket saddle salmon shadow silver spring stone summit thunder timber
    tulip tunnel umbrella valley velvet violet wagon walnut willow window winter yarn zebra
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfglmnprstvz" for vowel in "aeiou"]
_PLACEHOLDERS = {"#": string.digits, "?": string.ascii_uppercase}
# Maximum reference depth when searching a provider for RNGs, e.g. method -> instance -> helper -> RNG.
_SEARCH_DEPTH = 4


def word(bits: Column) -> Column:
    """Sample a lowercase word from ``WORDS``."""
    return _random_choice(WORDS, bits, 0)


def full_name(bits: Column, words: int = 2) -> Column:
    """Generate a fake name with ``words`` parts of three syllables each."""
    parts = [
        concat(*(_random_choice(_SYLLABLES, bits, 3 * part + i) for i in range(3)))
        for part in range(words)
    ]
    return initcap(concat_ws(" ", *parts))


def pattern(bits: Column, text: str) -> Column:
    """Replace each ``#`` in ``text`` with a random digit and each ``?`` with a random uppercase letter."""
    return concat(
        *(
            _random_choice(_PLACEHOLDERS[c], bits, i) if c in _PLACEHOLDERS else lit(c)
            for i, c in enumerate(text)
        )
    )


BUILT_IN_PROVIDERS: dict[str, Callable[..., Column]] = {
    "word": word,
    "full_name": full_name,
    "pattern": pattern,
}


def generate_text(
    bits: Column,
    provider: str | Callable[..., str] = "word",
    provider_kwargs: Mapping[str, Any] | None = None,
) -> Column:
    """Generate one string per row using a named built-in provider or a callable.

    A callable is invoked once per row with ``provider_kwargs``. If it has an ``rng`` parameter, it receives
    a ``random.Random`` seeded from the row seed ``bits``. Otherwise every RNG discoverable from it is reseeded
    from ``bits``: see :func:`_find_seed_functions`. Either way, the output is independent of partitioning.
    """
    provider_kwargs = dict(provider_kwargs or {})
    if callable(provider):
        return _make_provider_udf(provider, provider_kwargs)(bits)
    if provider not in BUILT_IN_PROVIDERS:
        raise ValueError(
            f"unknown provider {provider!r}; built in are {sorted(BUILT_IN_PROVIDERS)}"
        )
    return BUILT_IN_PROVIDERS[provider](bits, **provider_kwargs)


def _random_choice(choices: str | list[str], bits: Column, stream: int) -> Column:
    return get(texts(choices), uniform_int(len(choices), bits, stream).cast("int"))


def _make_provider_udf(
    provider: Callable[..., str], provider_kwargs: dict[str, Any]
) -> Callable[[Column], Column]:
    try:
        accepts_rng = "rng" in inspect.signature(provider).parameters
    except ValueError:
        accepts_rng = False

    def generate_batch(seeds: pd.Series) -> pd.Series:
        kwargs = (
            {**provider_kwargs, "rng": random.Random()}
            if accepts_rng
            else provider_kwargs
        )
        discovered_seed_fns = _find_seed_functions(
            [provider, kwargs], _SEARCH_DEPTH, set()
        )
        seed_fns = (
            [kwargs["rng"].seed] if accepts_rng else [random.seed, *discovered_seed_fns]
        )
        values = []
        for seed in seeds.tolist():
            for i, seed_fn in enumerate(seed_fns):
                seed_fn(i << 64 | seed % 2**64)
            values.append(str(provider(**kwargs)))
        return pd.Series(values, dtype=object)

    return pandas_udf(generate_batch, "string")


def _find_seed_functions(
    obj: Any, depth: int, seen: set[int]
) -> Iterator[Callable[[int], object]]:
    """Yield a seed function for each RNG found in ``obj`` or through its attributes, closures and arguments.

    Supports ``random`` and NumPy generators, and any object with a ``seed_instance`` method.
    """
    if id(obj) in seen:
        return
    seen.add(id(obj))
    if isinstance(obj, random.Random):
        yield obj.seed
    elif obj is np.random or isinstance(obj, np.random.RandomState):
        yield lambda seed: obj.seed(
            [seed >> shift & 0xFFFFFFFF for shift in (0, 32, 64)]
        )
    elif isinstance(obj, np.random.Generator):
        yield lambda seed: setattr(
            obj.bit_generator, "state", type(obj.bit_generator)(seed).state
        )
    elif inspect.ismethod(getattr(obj, "seed_instance", None)):
        yield obj.seed_instance
    elif depth:
        for referent in _get_referents(obj):
            yield from _find_seed_functions(referent, depth - 1, seen)


def _get_referents(obj: Any) -> list[Any]:
    if inspect.ismodule(obj):
        return []
    if inspect.isfunction(obj):
        closure = inspect.getclosurevars(obj)
        return [
            np.random if ref is np else ref
            for _, ref in sorted({**closure.globals, **closure.nonlocals}.items())
        ]
    if isinstance(obj, partial):
        return [obj.func, *obj.args, *obj.keywords.values()]
    if inspect.isroutine(obj):
        return [getattr(obj, name, None) for name in ("__self__", "__func__")]
    if isinstance(obj, (list, tuple, dict)):
        return list(obj.values() if isinstance(obj, dict) else obj)
    return [*getattr(obj, "__dict__", {}).values(), type(obj)]
