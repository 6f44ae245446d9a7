"""Layer runs, storage, audit trail and job entry points."""
