CASE
    WHEN $1.amount_paid > 0 THEN $1.amount_paid
    WHEN $1.amount > 0 THEN $1.amount
    WHEN $1.total > 0 THEN $1.total
    WHEN $1.draft_claim_amount_incl_tax > 0 THEN $1.draft_claim_amount_incl_tax
    ELSE 0.01
END
