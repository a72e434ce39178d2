-- The listed services.
SELECT * FROM (VALUES ('Sell', 0.050), ('Buy', 0.025), ('Lease', 0.150)) AS rates (service_name, rate)
