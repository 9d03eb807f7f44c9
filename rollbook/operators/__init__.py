"""Schema-agnostic DataFrame operators, parameterised by keys, columns and rules."""
