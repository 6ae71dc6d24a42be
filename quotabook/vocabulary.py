"""Billing domain constants: statuses, event types, audit entry types and JSON keys."""

# Subscription statuses. An entitled subscription grants its device limit; a current one is still
# shown on the account.
ACTIVE = "active"
TRIALING = "trialing"
PAST_DUE = "past_due"
UNPAID = "unpaid"
CANCELED = "canceled"
ENTITLED_STATUSES = (ACTIVE, TRIALING)
CURRENT_STATUSES = (ACTIVE, TRIALING, PAST_DUE)

# Sentinel value for an account with no device limit set.
NO_LIMIT_SET = -1

# The payment provider's event types that change billing state.
CHECKOUT_COMPLETED = "checkout.session.completed"
SUBSCRIPTION_CREATED = "customer.subscription.created"
SUBSCRIPTION_UPDATED = "customer.subscription.updated"
SUBSCRIPTION_DELETED = "customer.subscription.deleted"
INVOICE_FAILED = "invoice.payment_failed"
INVOICE_PAID = "invoice.payment_succeeded"
PLAN_EVENTS = (CHECKOUT_COMPLETED, SUBSCRIPTION_CREATED, SUBSCRIPTION_UPDATED)
STATE_EVENTS = (*PLAN_EVENTS, SUBSCRIPTION_DELETED)
INVOICE_EVENTS = (INVOICE_FAILED, INVOICE_PAID)
HANDLED_EVENTS = (*STATE_EVENTS, *INVOICE_EVENTS)
SUBSCRIPTION_EVENT_FAMILY = "customer.subscription."

# Audit entry types.
ENTRY_CREATED = "subscription_created"
ENTRY_STATUS_CHANGED = "status_changed"
ENTRY_PLAN_CHANGED = "plan_changed"
ENTRY_CANCELED = "subscription_canceled"
ENTRY_ENDED = "subscription_ended"
ENTRY_PAYMENT_FAILED = "payment_failed"
ENTRY_PAYMENT_SUCCEEDED = "payment_succeeded"
ENTRY_MIGRATED = "migrated"

# Maps column names to the billing keys in an account's JSON attributes.
BILLING_KEYS = {
    "plan_id": "subscriptionPlan",
    "status": "subscriptionStatus",
    "raw_date": "subscriptionStartDate",
    "provider_customer_id": "stripeCustomerId",
    "provider_subscription_id": "stripeSubscriptionId",
    "provider_payment_method_id": "stripePaymentMethodId",
    "cancel_flag": "cancelAtPeriodEnd",
}
LAST_ATTEMPT_KEY = "lastPaymentAttempt"
LAST_PAYMENT_KEY = "lastPaymentDate"

# The checkout metadata key that holds the buyer's initial password.
PASSWORD_KEY = "temporaryPassword"
