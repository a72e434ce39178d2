-- The property types that a load accepts: the listed ones, and those on stored rows.
SELECT unnest(['Condo', 'Co-op', 'Single Family', 'Townhouse', 'Multi-Family']) AS property_type
UNION SELECT property_type FROM brokerage_properties
