"""Column expressions for money, dates, periods, tax ids, text and markup."""
