SELECT *, try_cast(payload AS JSON) AS doc FROM venue_payloads
