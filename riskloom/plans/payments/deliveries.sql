SELECT * FROM card_transactions
