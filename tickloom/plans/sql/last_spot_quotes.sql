SELECT * FROM quotes WHERE mkt_type = 'spot' AND is_last
