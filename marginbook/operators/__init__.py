"""DataFrame operators. Each processes all accounts at once and writes no output."""
