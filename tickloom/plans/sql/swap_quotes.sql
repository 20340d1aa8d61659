SELECT * FROM quotes WHERE mkt_type = 'swap'
