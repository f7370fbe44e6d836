CASE
    WHEN $1.total > 0 THEN $1.total
    WHEN $1.draft_claim_amount_incl_tax > 0 THEN $1.draft_claim_amount_incl_tax
    ELSE @canonical_paid
END
