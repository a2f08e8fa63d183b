"""Query parsing as column expressions, so that a table of queries of any size is parsed and validated in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from lexlake.functions.arrays import bind

ATOM = "a"


def _field_prefix_pattern(fields: Sequence[str]) -> str:
    return f"(?:({'|'.join(fields)}):)"


def clause_fields(clause: Column, fields: Sequence[str]) -> Column:
    """Return the field targeted by a clause such as ``title:word``, or all ``fields`` if it has no field prefix."""
    field_name = regexp_extract(clause, rf"\A{_field_prefix_pattern(fields)}", 1)
    return when(field_name != "", array(field_name)).otherwise(lit(list(fields)))


def strip_field_prefix(clause: Column, fields: Sequence[str]) -> Column:
    """Remove the field prefix from a clause."""
    return regexp_replace(clause, rf"\A{_field_prefix_pattern(fields)}", "")


def tokenize_expression(expression: Column | str, fields: Sequence[str]) -> Column:
    """Split an expression into lexemes: quoted phrases, words, parentheses and unmatched quotes."""
    pattern = rf'{_field_prefix_pattern(fields)}?"[^"]*"|[^ "()]+|["()]'
    return regexp_extract_all(coalesce(expression, lit("")), lit(pattern), 0)


def outline(lexemes: Column | str, fields: Sequence[str]) -> Column:
    """Map each lexeme to a grammar symbol: ``(x OR "y z") AND NOT w`` becomes ``( a | a ) & ! a``."""

    def to_symbol(lexeme: Column) -> Column:
        return (
            when(lexeme.isin("(", ")", '"'), lexeme)
            .when(lexeme == "NOT", "!")
            .when(lexeme == "AND", "&")
            .when(lexeme == "OR", "|")
            .when(lexeme.isin(*(f"{field}:" for field in fields)), ":")
            .otherwise(ATOM)
        )

    return transform(lexemes, to_symbol)


def syntax_error(symbols: Column) -> Column:
    """Return the syntax error code for the symbols produced by ``outline``, or null if they are well formed."""
    parenthesized = concat(lit("("), array_join(symbols, ""), lit(")"))
    final_depth = aggregate(
        symbols,
        lit(0),
        lambda depth, symbol: when(
            depth >= 0,
            depth + (symbol == "(").cast("int") - (symbol == ")").cast("int"),
        ),
    )
    return (
        when(size(symbols) == 0, "empty")
        .when(array_contains(symbols, '"'), "unbalanced_quotes")
        .when(~final_depth.eqNullSafe(0), "unbalanced_parentheses")
        .when(array_contains(symbols, ":"), "field_without_text")
        .when(parenthesized.rlike(r"[(!&|][)&|]"), "missing_operand")
    )


def evaluate_expression(symbols: Column, true_indices: Column) -> Column:
    """Evaluate a well-formed boolean expression in which only the atoms at ``true_indices`` are true.

    Precedence is NOT, then AND, then OR, which is also implied between adjacent operands. A single pass keeps a
    stack frame per open parenthesis, tracking whether an ``earlier`` OR branch was true, whether the ``current``
    branch is still true, and whether the next operand is ``negated``.
    """

    def make_frame(
        earlier: Column | bool,
        current: Column | bool = True,
        negated: Column | bool = False,
    ) -> Column:
        frame_fields = {"earlier": earlier, "current": current, "negated": negated}
        return array(
            struct(*(lit(value).alias(name) for name, value in frame_fields.items()))
        )

    def pop_frame(stack: Column) -> Column:
        return F.slice(stack, 2, size(stack))

    def evaluate_top(stack: Column) -> Column:
        return stack[0]["earlier"] | stack[0]["current"]

    def apply_operand(stack: Column, operand: Column) -> Column:
        top = stack[0]
        return concat(
            make_frame(top["earlier"], top["current"] & (operand != top["negated"])),
            pop_frame(stack),
        )

    def apply_symbol(stack: Column, i: Column) -> Column:
        symbol, top = symbols[i], stack[0]
        return (
            when(symbol == ATOM, apply_operand(stack, array_contains(true_indices, i)))
            .when(
                symbol == "!",
                concat(
                    make_frame(top["earlier"], top["current"], ~top["negated"]),
                    pop_frame(stack),
                ),
            )
            .when(symbol == "(", concat(make_frame(False), stack))
            .when(symbol == ")", apply_operand(pop_frame(stack), evaluate_top(stack)))
            .otherwise(stack)
        )

    def step(stack: Column, i: Column) -> Column:
        starts_or_branch = get(symbols, i - 1).isin(ATOM, ")") & ~symbols[i].isin(
            "&", ")"
        )
        updated = when(
            starts_or_branch, concat(make_frame(evaluate_top(stack)), pop_frame(stack))
        ).otherwise(stack)
        return bind(updated, lambda updated_stack: apply_symbol(updated_stack, i))

    return aggregate(
        transform(symbols, lambda _, i: i), make_frame(False), step, evaluate_top
    )
