"""Column helpers shared by the operators: text, money, fares, ids."""
