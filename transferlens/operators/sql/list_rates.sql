SELECT row_number() OVER (ORDER BY source_currency COLLATE "C", target_currency COLLATE "C") AS rank,
       source_currency, target_currency, rate, fee_percentage FROM exchange_rates
