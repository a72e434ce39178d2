-- Every deal with what it earned and cost; null where nothing is booked.
SELECT *,
       (SELECT sum(amount) FROM revenues r WHERE r.transaction_id = d.transaction_id) AS earned,
       (SELECT sum(amount) FROM expenses e WHERE e.transaction_id = d.transaction_id) AS spent
FROM deals d
