"""Batch view queries and the reference SQL that defines their expected results."""
