"""Analysis of trading bot records: journals, orders, fills, accounts, performance and risk."""
