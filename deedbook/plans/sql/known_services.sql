-- The services that a load accepts: the listed ones, and at the default rate those on stored rows.
-- uses: commission_rates
SELECT * FROM commission_rates
UNION SELECT service_name, 0.050 FROM listings ANTI JOIN commission_rates USING (service_name)
