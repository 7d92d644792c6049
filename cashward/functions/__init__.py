"""Row-level accounting rules, written as Spark SQL expressions that operators combine."""
