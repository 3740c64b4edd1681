"""Reusing column expressions between plans."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from threading import RLock

from pyspark import SparkContext

_build_lock = RLock()


def built_once[Result](build: Callable[..., Result]) -> Callable[..., Result]:
    """Remember the expressions that ``build`` returns for the same plain arguments.

    Every node of an expression costs several calls to the JVM, half a second for all the cleaning
    rules. Jobs that plan them for each snapshot or micro-batch would pay that again and again.
    """

    @lru_cache(maxsize=256)
    def in_context(context: SparkContext, *arguments: Hashable) -> Result:
        return build(*arguments)

    @wraps(build)
    def reuse(*arguments: Hashable) -> Result:
        with _build_lock:
            return in_context(SparkContext.getOrCreate(), *arguments)

    return reuse
