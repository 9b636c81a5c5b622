"""Helpers that build column expressions as Spark SQL strings.

Each function takes column names or expressions and returns an expression using only built-in
functions, so results can be composed and passed to `selectExpr`, `where` and `F.expr`. A SQL string
needs a single JVM call, whereas a `Column` needs several per operator.
"""
